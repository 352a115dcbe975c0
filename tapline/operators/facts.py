"""The sales fact and the rows it rejects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.numbers import MONEY
from tapline.operators.cleaning import first_true
from tapline.operators.enrichment import GOAL_KEY_CARRIED
from tapline.operators.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    UNKNOWN,
    UNKNOWN_GOAL_KEY,
    brand_key,
    customer_key,
    goal_key,
    material_key,
)

FACT_KEYS = ["sk_customer", "sk_brand", "date", "sk_material", "sk_goal"]
REJECT_COLUMNS = [
    "source_file",
    "row_num",
    "customer_id",
    "brand_id",
    "material_id",
    "doc_date",
    "sale_date",
    "amount",
    "reason",
]


def reject_reason(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """Why a flat sales row cannot enter the fact, NULL when it can."""
    return first_true(
        (F.col("customer_id").isNull(), "null_customer"),
        (F.col("brand_id").isNull(), "null_brand"),
        (F.col("material_id").isNull(), "null_material"),
        (F.col("sale_date").isNull(), "bad_date"),
        ((F.col("sale_date") < F.lit(start)) | (F.col("sale_date") > F.lit(end)), "outside_calendar"),
    )


def fact_rows(flat: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Flat rows that enter the fact, each with its member keys.

    The keys are the dimensions' hash keys computed in place, so no dimension
    is joined: the fact costs one scan and one aggregation whatever the size
    of the customer or material dimensions.  A row has a goal member exactly
    when the goal join found one; its key comes with the join when present.
    """
    kept = flat.filter(reject_reason(start, end).isNull())
    if GOAL_KEY_CARRIED in flat.columns:
        matched_goal = F.col(GOAL_KEY_CARRIED)
    else:
        matched_goal = F.when(F.col("goal").isNotNull(), goal_key(F.col("brand_desc"), F.col("year")))
    return kept.select(
        customer_key().alias("sk_customer"),
        brand_key().alias("sk_brand"),
        F.col("sale_date").alias("date"),
        material_key().alias("sk_material"),
        F.coalesce(matched_goal, F.lit(UNKNOWN_GOAL_KEY)).cast("bigint").alias("sk_goal"),
        "amount",
    )


def fact_sales_exact(flat: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The sales fact with the amount kept as an exact decimal sum.

    Partial sums are combined map-side before the shuffle, so a customer with
    a third of all rows sends one partial row per task, not its rows.
    """
    return fact_rows(flat, start, end).groupBy(*FACT_KEYS).agg(
        F.sum(F.col("amount").cast(MONEY)).cast(MONEY).alias("amount")
    )


def fact_sales(flat: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Summed amount per customer, brand, day, material and goal member."""
    exact = fact_sales_exact(flat, start, end)
    return exact.select(*FACT_KEYS, F.col("amount").cast("double").alias("amount"))


def fact_sales_rejects(flat: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Flat rows the fact leaves out, with the first reason that applies."""
    reasoned = flat.withColumn("reason", reject_reason(start, end))
    return reasoned.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def described_fact(
    fact: DataFrame, customer: DataFrame, address: DataFrame, brand: DataFrame, material: DataFrame, goal: DataFrame
) -> DataFrame:
    """The sales fact with the attributes of its members in place of their keys.

    A customer without a postal key has no address to join, so such customers
    never meet on one key.  The unknown goal member gives a NULL goal.
    """
    known_goal = goal.filter(F.col("sk_goal") != UNKNOWN_GOAL_KEY).select("sk_goal", "goal")
    place = lambda name: F.coalesce(name, F.lit(UNKNOWN)).alias(name)
    placed = customer.join(address.drop("sk_address"), "zip_code", "left").select(
        "sk_customer", "customer_id", "zip_code", place("city"), place("state")
    )
    joined = fact.join(placed, "sk_customer").join(brand, "sk_brand").join(material, "sk_material").join(known_goal, "sk_goal", "left")
    return joined.select(
        "customer_id", "zip_code", "city", "state", "brand_id", "brand_desc", "date",
        "material_id", "b2b_status", "material_packaging", "material_type", "goal", "amount",
    )
