"""Pack input columns into a struct to avoid name collisions with an operator's working columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

_INPUT_ROW_COL = "input_row"


def pack_columns(
    rows: DataFrame, keep: Sequence[str] | None = None, **working_cols: Column
) -> DataFrame:
    """Pack the ``keep`` columns (default: all) into one struct and select it alongside ``working_cols``."""
    packed = struct(*(keep or ["*"])).alias(_INPUT_ROW_COL)
    return rows.select(
        packed, *[column.alias(name) for name, column in working_cols.items()]
    )


def get_packed_column(name: str) -> Column:
    """Return a column from the struct created by ``pack_columns``."""
    return col(_INPUT_ROW_COL)[name]


def unpack_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the packed columns and append ``result_cols``, which replace packed columns of the same name."""
    input_cols = [
        get_packed_column(name).alias(name)
        for name in rows.schema[_INPUT_ROW_COL].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *input_cols, *[column.alias(name) for name, column in result_cols.items()]
    )
