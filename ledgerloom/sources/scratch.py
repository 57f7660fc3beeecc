"""Intermediate tables in the cluster's shared folder.

Long jobs cut their lineage by writing a table and reading it again, so an
executor lost later costs only the current step.  Folders live under the
session's ``spark.checkpoint.dir`` and are named afresh for each run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.results import shared_dir


class Scratch:
    """Writes tables of one run and drops those that are no longer needed."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/scratch/{name}-{uuid.uuid4().hex}"
        self._count = 0
        self._paths: dict[int, str] = {}

    def new_path(self, name: str) -> str:
        """A path in this run's folder that nothing else uses."""
        self._count += 1
        return f"{self.root}/{self._count}-{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the written table."""
        path = self.new_path(name)
        df.write.option("compression", "zstd").parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = path
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``save`` of this run wrote."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(conf).delete(path, True)
