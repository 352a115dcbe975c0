"""One clean set of attributes for things that sales describe in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.numbers import parse_packaging


def material_master(sales: DataFrame) -> DataFrame:
    """Each material's most frequent type, pack size and brand, each taken on its own.

    ``sales`` holds each workbook line once.  Missing values don't count, and the
    smallest of equally frequent ones wins.  Lines are counted per combination
    first, so a material with many sales sends few rows on.
    """
    kind = F.lower(F.trim("material_type"))
    cleaned = sales.filter("material_id is not null").select(
        "material_id",
        F.when(~kind.isin("", "n/a"), kind).alias("material_type"),
        parse_packaging(F.col("material_packaging")).alias("units_per_pack"),
        F.col("brand_id").cast("bigint").alias("brand_id"),
    )
    attributes = ["material_type", "units_per_pack", "brand_id"]
    combined = cleaned.groupBy("material_id", *attributes).agg(F.count("*").alias("lines"))
    apart = F.array(*(F.struct(*(F.when(F.lit(a == b), F.col(b)).alias(b) for b in attributes)) for a in attributes))
    counted = combined.select("material_id", "lines", F.inline(apart)).groupBy("material_id", *attributes).agg(F.sum("lines").alias("lines"))
    first = lambda name: F.min(F.when(F.col(name).isNotNull(), F.struct((-F.col("lines")).alias("order"), F.col(name))))[name]
    return counted.groupBy("material_id").agg(*(first(name).alias(name) for name in attributes))
