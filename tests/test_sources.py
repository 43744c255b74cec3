"""Test CSV exports, stage tables and versioned tables."""

import csv
import gzip
import io
import random
from datetime import datetime

import pytest
from pyspark.sql.types import StructType
from tillwise.runtime import create_local_dataframe
from tillwise.sources.stage_tables import (
    MissingInputError,
    read_input,
    read_stage_table,
    write_stage_table,
)
from tillwise.sources.versioned import GRACE_VERSIONS, KeyedTable, VersionedTable


def random_csv_strings(count: int, alphabet: str) -> list[str]:
    """Generate random strings from ``alphabet`` to exercise CSV parsing edge cases."""
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)]


def test_stage_table_round_trips_losslessly_and_overwrites_on_rerun(spark, tmp_path):
    schema = StructType.fromDDL(
        "first string, amount double, moment timestamp_ntz, last string"
    )
    rng = random.Random(1)
    rows = [
        (
            text,
            rng.random() * 10.0 ** rng.randint(-300, 300),
            datetime(2011, 3, 27, 1, 30, 0, i),
            text,
        )
        for i, text in enumerate(random_csv_strings(3000, 'a,"\\ #\t\n\ré\x00\ufeff'))
    ]
    rows.append((None, None, None, None))
    for _ in range(2):
        write_stage_table(
            create_local_dataframe(spark, rows, schema), str(tmp_path / "table")
        )
    actual = read_stage_table(spark, str(tmp_path / "table"), schema).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(rows, key=repr)


def test_read_input_resolves_columns_by_name_and_reports_missing_inputs(
    spark, tmp_path
):
    df = create_local_dataframe(spark, [(1, "x", 2.5)], "a int, b string, c double")
    write_stage_table(df, str(tmp_path / "table"))
    df.write.parquet(str(tmp_path / "table.parquet"))
    for path in (str(tmp_path / "table"), str(tmp_path / "table.parquet")):
        assert read_input(
            spark, path, StructType.fromDDL("c double, a int")
        ).collect() == [(2.5, 1)]
        with pytest.raises(MissingInputError, match="lacks these columns: d, e"):
            read_input(spark, path, StructType.fromDDL("a int, d int, e int"))
    with pytest.raises(MissingInputError, match="no table"):
        read_input(spark, str(tmp_path / "absent"), df.schema)


def test_upsert_handles_replays_version_gaps_and_partial_writes(spark, tmp_path):
    table = KeyedTable(
        VersionedTable(spark, str(tmp_path), "key int, value int"), ("key",), span=3
    )
    expected = {}
    assert table.read().collect() == []
    for version in (0, 1, 1, 2, 4, 4, 5, 6):
        changes = {version: version, 100: version}
        table.upsert(
            create_local_dataframe(spark, changes.items(), table.log.schema), version
        )
        expected |= changes
        assert dict(table.read().collect()) == expected
    (tmp_path / "version=7").mkdir()
    (tmp_path / "version=7" / "part-0.parquet").write_text(
        "a write that never finished"
    )
    assert table.read().count() == len(expected)


def test_retention_bounds_version_count_and_keeps_versions_from_previous_runs(
    spark, tmp_path
):
    schema = "key int, value int"
    VersionedTable(spark, str(tmp_path / "whole"), schema).write(
        create_local_dataframe(spark, [(0, 0)], schema), 0
    )
    snapshot_table = VersionedTable(spark, str(tmp_path / "whole"), schema)
    keyed_table = KeyedTable(
        VersionedTable(spark, str(tmp_path / "keyed"), schema), ("key",), span=8
    )
    for version in range(1, 41):
        batch_df = create_local_dataframe(spark, [(version, version)], schema)
        snapshot_table.supersede(batch_df, version)
        keyed_table.upsert(batch_df, version)
        assert len(list((tmp_path / "keyed").iterdir())) <= 2 * keyed_table.span
    assert snapshot_table.versions() == [
        0,
        *range(40 - GRACE_VERSIONS, 41),
    ] and snapshot_table.latest().collect() == [(40, 40)]
    assert sorted(keyed_table.read().collect()) == [
        (version, version) for version in range(1, 41)
    ]
