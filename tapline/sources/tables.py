"""Input tables of the model and their schemas.

The model starts from four staged inputs kept as Parquet: ``sales_rows`` (one
row per workbook line), ``brand_goals`` (the goals file, all text),
``postal_responses`` (captured replies of the postal lookup service) and
``landing_files`` (the landing folder as a binary-file listing).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SALES_COLUMNS = [
    "source_file",
    "row_num",
    "customer_id",
    "postal_code",
    "doc_date",
    "material_id",
    "b2b_status",
    "material_packaging",
    "material_type",
    "brand_id",
    "brand_desc",
    "amount",
    "loaded_at",
]

SALES_SCHEMA = (
    "source_file string, row_num int, customer_id bigint, postal_code string, "
    "doc_date string, material_id bigint, b2b_status boolean, material_packaging string, "
    "material_type string, brand_id bigint, brand_desc string, amount decimal(18,2), "
    "loaded_at timestamp"
)
GOALS_SCHEMA = "brand_desc string, goal string, year string"
RESPONSES_SCHEMA = "postal_key string, requested_at timestamp, status int, body string"
LANDING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has task slots.

    A large input arrives in many files and row groups and is returned as it
    is; a small file written as one row group would otherwise be parsed and
    hashed by a single task, so it is hash-partitioned on ``keys`` first
    (deterministic on retry, and cheaper than a round-robin spread, which
    sorts its input to stay deterministic).
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *keys)


@dataclass(frozen=True)
class Inputs:
    """The staged inputs of one model run."""

    sales: DataFrame
    goals: DataFrame
    responses: DataFrame
    landing: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        """Inputs stored as ``<folder>/<table>.parquet``."""
        return cls(
            sales=spread(read_parquet_table(spark, folder, "sales_rows"), ["source_file", "row_num"]),
            goals=read_parquet_table(spark, folder, "brand_goals"),
            responses=read_parquet_table(spark, folder, "postal_responses"),
            landing=read_parquet_table(spark, folder, "landing_files"),
        )
