"""Access to the retail dataset's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
