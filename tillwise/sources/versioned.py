"""Versioned Parquet tables whose writes are idempotent and safe to interrupt.

Each version has its own directory and becomes visible only once its write completes. Rewriting a version
overwrites it. Superseded versions eventually expire, but only the table instance that wrote them deletes them, so
versions from earlier runs are retained.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from tillwise.runtime import create_local_dataframe
from tillwise.sources.files import list_completed_subdirs, write_with_cleanup

# Number of superseded versions to retain for replays and in-flight readers.
GRACE_VERSIONS = 8


@dataclass(frozen=True)
class VersionedTable:
    """A table whose versions hold either appended rows (use ``read``) or full snapshots (use ``latest``)."""

    spark: SparkSession
    folder: str
    schema: StructType | str
    _written: dict[int, Callable[[], object]] = field(
        default_factory=dict, init=False, compare=False
    )

    def versions(self, before: int | None = None) -> list[int]:
        committed = (
            int(name.removeprefix("version="))
            for name in list_completed_subdirs(self.spark, self.folder)
        )
        return sorted(
            version for version in committed if before is None or version < before
        )

    def write(self, df: DataFrame, version: int) -> None:
        self._written[version] = write_with_cleanup(df, self._path(version))

    def supersede(self, df: DataFrame, version: int) -> None:
        """Write a full snapshot and expire superseded versions beyond the retention limit."""
        self.write(df, version)
        self.expire(before=sorted(self._written)[-GRACE_VERSIONS - 1 :][0])

    def expire(self, before: int) -> None:
        """Delete the versions older than ``before`` that this instance wrote."""
        for version in sorted(v for v in self._written if v < before):
            cleanup = self._written.pop(version)
            cleanup()

    def read(self, before: int | None = None) -> DataFrame:
        """Read all versions, or only those older than ``before``."""
        return self.read_versions(self.versions(before)).drop("version")

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one older than ``before``."""
        return self.read_versions(self.versions(before)[-1:]).drop("version")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        if not versions:
            return create_local_dataframe(self.spark, [], self.schema).withColumn(
                "version", lit(0)
            )
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(*map(self._path, versions))

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost scales with the number of changed rows.

    Each version stores only the changed rows. The first version of every ``span`` is compacted into a full
    snapshot, so a reader never merges more than ``span`` directories. Spans older than the previous one expire.
    """

    log: VersionedTable
    key: tuple[str, ...]
    span: int = 16

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df`` as the given version. It is evaluated only once, so it can be a stateful micro-batch."""
        prior_versions = self.log.versions(before=version)
        should_compact = (
            bool(prior_versions)
            and prior_versions[-1] // self.span < version // self.span
        )
        if should_compact:
            df = self._newest(
                self._live_rows(prior_versions).unionByName(
                    df.withColumn("version", lit(version))
                )
            )
        self.log.write(df, version)
        if should_compact:
            self.log.expire(before=prior_versions[-1] // self.span * self.span)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key across all versions, or only those older than ``before``."""
        versions = self.log.versions(before)
        df = self._live_rows(versions)
        return self._newest(df) if len(versions) > 1 else df.drop("version")

    def _live_rows(self, versions: list[int]) -> DataFrame:
        return self.log.read_versions(
            [v for v in versions if v // self.span == versions[-1] // self.span]
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("version"))
        )
        return (
            df.withColumn("age", recency_rank).filter("age = 1").drop("version", "age")
        )
