"""Helpers for directory listings and small marker files on any Hadoop-compatible file system."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that creates a ``_SUCCESS`` marker, even if the cluster disables them."""
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to ``path`` completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_completed_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories of ``path`` that contain a ``_SUCCESS`` marker."""
    fs, pattern = _resolve_hadoop_path(spark, f"{path}/*/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]


def write_with_cleanup(df: DataFrame, path: str) -> Callable[[], object]:
    """Write ``df`` to ``path`` as Parquet and return a cleanup callback that can delete only that directory."""
    get_overwrite_writer(df).parquet(path)
    fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    return lambda: fs.delete(hadoop_path, True)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
