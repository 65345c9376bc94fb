"""Reading the input logs as batch or streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import LOG_SCHEMAS

TABLES = tuple(LOG_SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    """Location of a log stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A log as a batch DataFrame, with its declared schema (no inference)."""
    return spark.read.schema(LOG_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_log_stream(spark: SparkSession, base_dir: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A log as a streaming DataFrame that starts from its earliest record.

    ``base_dir`` holds the log either as the single file ``<name>.parquet`` or
    as a folder of that name with many part files; new files that land there
    are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(LOG_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single file: watch its folder for files of that name only.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
