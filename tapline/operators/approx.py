"""Approximate distinct counts and quantiles for very large histories.

Distinct customers are counted with HyperLogLog sketches (Apache DataSketches,
built into Spark).  A sketch is a few kilobytes whatever the group size, is
merged map-side before the shuffle, and stays exact while a group has few
distinct values, because the sketch keeps exact hash coupons until it fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.numbers import MONEY
from tapline.operators.joins import join_small

# log2 of the sketch's bucket count: 2^14 buckets, about 0.8% standard error.
SKETCH_LG_K = 14
# Rank accuracy of percentile_approx: error at most n / QUANTILE_ACCURACY ranks.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(column: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), SKETCH_LG_K)).cast("double")


def approx_active_customers_by_year(fact: DataFrame) -> DataFrame:
    """Estimated distinct customer members per year."""
    return fact.groupBy(F.year("date").alias("year")).agg(
        distinct_estimate("sk_customer").alias("customers_estimate")
    )


def approx_active_customers_by_brand_month(
    fact: DataFrame, dim_brand: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Estimated distinct customer ids per brand member and month.

    Sketches are built per (brand member, month, customer member) group and
    merged, so the join to the customer dimension sees pre-reduced rows.
    """
    per_member = fact.groupBy("sk_brand", F.date_format("date", "yyyy-MM").alias("year_month"), "sk_customer").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    named = per_member.join(dim_customer.select("sk_customer", "customer_id"), "sk_customer", "inner")
    branded = join_small(named, dim_brand.select("sk_brand", "brand_id", "brand_desc"), "sk_brand", "inner")
    return branded.groupBy("brand_id", "brand_desc", "year_month").agg(
        distinct_estimate("customer_id").alias("customers_estimate")
    )


def approx_customer_amount_quantiles(flat: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customers' yearly amount per brand."""
    per_customer = (
        flat.filter(
            F.col("customer_id").isNotNull()
            & F.col("brand_id").isNotNull()
            & F.col("sale_date").isNotNull()
            & F.col("amount").isNotNull()
        )
        .groupBy("brand_id", "year", "customer_id")
        .agg(F.sum(F.col("amount").cast(MONEY)).cast("double").alias("customer_amount"))
    )
    quantiles = F.percentile_approx("customer_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_brand = per_customer.groupBy("brand_id", "year").agg(
        F.count(F.lit(1)).alias("customers"), quantiles.alias("_q")
    )
    return per_brand.select(
        "brand_id",
        "year",
        "customers",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
