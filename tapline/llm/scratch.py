"""Intermediate tables of one run, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tapline.sources.store import checkpoint_root


class Scratch:
    """A fresh folder for one run's intermediate tables.

    A table written here cuts the lineage: a lost executor costs the tasks that
    were running, not the stages before.  The folder lies under
    ``spark.checkpoint.dir``.  ``drop`` removes a table written by this object;
    the table a result is read from stays, as other checkpoints do.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the stored rows."""
        df.write.option("compression", "zstd").parquet(self.path(name))
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Remove tables that this object wrote and that nothing reads any more."""
        for name in self._written.intersection(names):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(name)
