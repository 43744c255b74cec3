"""Lossless intermediate tables passed between pipeline stages, stored as CSV with headers or as Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.sources.files import exists, get_overwrite_writer

# Strings may contain line breaks, so the files are not splittable. This limit keeps each small enough for one task.
ROWS_PER_FILE = 1_000_000

# Quotes inside a quoted field are escaped by doubling; there is no other escape character.
CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_CSV_OPTIONS = {
    **CSV_QUOTE_OPTIONS,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class MissingInputError(ValueError):
    """Raised when a job's input table or a required column is missing."""


def write_stage_table(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as CSV. All values round-trip except empty strings, which are read back as null.

    ``compressed`` files end in ``.csv.gz``. The files are not splittable anyway, so gzip does not reduce parallelism.
    """
    writer = get_overwrite_writer(df).options(
        **_CSV_OPTIONS,
        timestampNTZFormat=_TIMESTAMP_FORMAT,
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    (writer.options(**_GZIP_OPTIONS) if compressed else writer).csv(path)


def read_stage_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` by name. Malformed values fail the job instead of becoming null."""
    _require_table(spark, path)
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    _require_columns(path, header, schema)
    file_schema = StructType(
        [
            schema[n] if n in schema.names else StructField(n, StringType())
            for n in header
        ]
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(file_schema).csv(path).select(*schema.names)


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def write_output(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite a job's output as Parquet if ``path`` ends in ``.parquet``, otherwise as optionally compressed CSV."""
    if is_parquet(path):
        get_overwrite_writer(df).parquet(path)
    else:
        write_stage_table(df, path, compressed)


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job's input as Parquet if ``path`` ends in ``.parquet``, otherwise as a CSV stage table."""
    if not is_parquet(path):
        return read_stage_table(spark, path, schema)
    _require_table(spark, path)
    _require_columns(path, spark.read.parquet(path).columns, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _require_table(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise MissingInputError(
            f"There is no table at {path}. Run the stage that writes it first."
        )


def _require_columns(path: str, actual_columns: list[str], schema: StructType) -> None:
    missing = [name for name in schema.names if name not in actual_columns]
    if missing:
        raise MissingInputError(
            f"The table at {path} lacks these columns: {', '.join(missing)}."
        )
