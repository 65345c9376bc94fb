"""Intermediate tables of one computation, written to the shared folder and removed when done with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.session import new_run_dir


class WorkTables:
    """Parquet tables that cut the lineage of iterative jobs.

    ``save`` writes a frame below ``spark.checkpoint.dir`` and returns it as
    read back, so lost executors repeat nothing before it.  ``drop`` removes
    tables that this object wrote, once nothing reads them any more.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._folder = spark, new_run_dir(spark, label)
        self._tables: list[tuple[DataFrame, str]] = []

    def save(self, frame: DataFrame) -> DataFrame:
        path = f"{self._folder}/{len(self._tables)}"
        frame.write.parquet(path)
        table = self._spark.read.schema(frame.schema).parquet(path)
        self._tables.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        jvm, conf = self._spark.sparkContext._jvm, self._spark.sparkContext._jsc.hadoopConfiguration()
        for written, name in self._tables:
            if any(written is table for table in tables):
                path = jvm.org.apache.hadoop.fs.Path(name)
                path.getFileSystem(conf).delete(path, True)
