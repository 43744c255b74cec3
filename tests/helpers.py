"""Helpers for loading test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.points import Points
from tillwise.runtime import create_local_dataframe


def get_data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def saved(output_dir: Path) -> pd.DataFrame:
    """Read a job's CSV part files, each with a header row, into one pandas DataFrame."""
    parts = [
        pd.read_csv(part, float_precision="round_trip")
        for part in output_dir.glob("*.csv")
    ]
    return pd.concat(parts, ignore_index=True)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.execute(sql)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} differs from {right}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result.columns == [column[0] for column in expected.description]
    try:
        assert_same_rows(result.collect(), expected.fetchall())
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert to pandas and sort ascending by ``sort_cols``, which defaults to the first column."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_cols or df.columns[:1]), ignore_index=True)
    )


def as_points(spark: SparkSession, coordinates: np.ndarray) -> Points:
    """Build Points from a coordinate matrix, using the row indices as ids."""
    df = create_local_dataframe(
        spark,
        enumerate(coordinates.astype(float).tolist()),
        "id bigint, point array<double>",
    )
    return Points(df, *coordinates.shape)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
