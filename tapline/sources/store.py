"""Where the model's tables live.

Tables are Parquet directories named ``<layer>.<table>`` under one root, by
default the session's warehouse directory, which a cluster places on shared
storage.  Jobs read their own writes back so later stages start from the stored
rows instead of re-running the lineage.

Replacing a table writes a new version beside the old one and then marks it as
complete; nothing is deleted.  Who has opened a version keeps reading it, and
writers at the same time each get their own.  Old versions can go once no job
that began before the newest still runs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructType,
)

ROOT_SETTING = "tapline.warehouse.dir"
#: Ends the name of the empty file that marks a version as complete.
COMPLETE = ".complete"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` wins; otherwise the folder set on the context;
    otherwise a folder under the warehouse, which is then set on the context.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(_join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def typed(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """``df`` in the columns of ``schema``; an error if names differ or types don't fit."""
    missing = [c for c in schema.names if c not in df.columns]
    extra = [c for c in df.columns if c not in schema.names]
    if missing or extra:
        raise ValueError(f"columns differ from {name}: missing {missing}, extra {extra}")
    wrong = [f.name for f in schema.fields if not _fits(df.schema[f.name].dataType, f.dataType)]
    if wrong:
        raise TypeError(f"types differ from {name}: {wrong}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def _fits(given: DataType, declared: DataType) -> bool:
    """Whether every value of one type is a value of the other."""
    wider = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4}
    if type(given) in wider and type(declared) in wider:
        return wider[type(given)] <= wider[type(declared)]
    if isinstance(given, DecimalType) and isinstance(declared, DecimalType):
        return given.scale <= declared.scale and given.precision - given.scale <= declared.precision - declared.scale
    return given == declared or isinstance(given, NullType) or isinstance(given, FloatType) and isinstance(declared, DoubleType)


class TableStore:
    """A set of layered Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, namespace: str = "model") -> "TableStore":
        base = spark.conf.get(ROOT_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
        return cls(spark, _join(base, "tapline", namespace))

    def path(self, name: str) -> str:
        """The folder of a table: of its newest complete version, or the plain one if it has no versions."""
        versions = self._versions(name)
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(versions)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        complete = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        newest = max((v.removesuffix(COMPLETE) for v in complete if v.endswith(COMPLETE)), default=None)
        return _join(versions, newest) if newest else _join(self.root, *name.split("."))

    def _versions(self, name: str) -> str:
        return _join(self.root, "_versions", *name.split("."))

    def exists(self, name: str) -> bool:
        """Whether the table has been written (a readable Parquet folder)."""
        try:
            self.read(name).schema
        except AnalysisException:
            return False
        return True

    def read(self, name: str, ddl: str | None = None) -> DataFrame:
        """The stored rows; with declared columns also of a table that was written without rows."""
        reader = self.spark.read.schema(ddl) if ddl else self.spark.read
        return reader.parquet(self.path(name))

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table's rows and schema with ``df``; return the stored rows.

        The returned rows are those of this write, also if another follows.
        """
        version = _join(self._versions(name), f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}")
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(version)
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(version + COMPLETE)
        mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(mark).close()
        return self.spark.read.parquet(version)

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Replace only the partitions present in ``df``; others stay.

        Re-writing the same partition values gives the same table, which makes a
        batch load idempotent: a rerun after a stop replaces its own partitions.
        """
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def insert_by_name(self, df: DataFrame, name: str) -> None:
        """Append ``df`` to an existing table, matching columns by name.

        A column that one side lacks, or whose type doesn't fit the table's, is an error.
        """
        self.append(typed(df, self.read(name).schema, name), name)

    def insert_partitions(self, df: DataFrame, name: str, ddl: str, partition_by: list[str]) -> None:
        """Write ``df`` as partitions of a table with declared columns; other partitions stay.

        Columns are matched by name; one that is missing, unknown or of a type
        that doesn't fit is an error, and nothing is written.
        """
        self.overwrite_partitions(typed(df, StructType.fromDDL(ddl), name), name, partition_by)

    def create_if_absent(self, name: str, ddl: str) -> None:
        """Create an empty table with declared column types when it is missing."""
        if not self.exists(name):
            self.spark.createDataFrame([], ddl).write.mode("overwrite").parquet(self.path(name))

    def scratch(self, label: str) -> str:
        """A fresh folder under the store for one run's intermediate rows."""
        return _join(self.root, "_scratch", f"{label}-{uuid.uuid4().hex[:12]}")
