"""Dimensions of the star schema.

Every member's surrogate key is a hash of its attributes (see
``tapline.functions.keys``), written with the same expressions the sales fact
uses, so a fact row finds its members without joining the dimensions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.keys import surrogate_key
from tapline.functions.postal import normalize_postal_key
from tapline.operators.cleaning import typed_goals

# Calendar bounds of the model: sales outside them are rejected by the fact.
CALENDAR_START = dt.date(2018, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
UNKNOWN = "N/A"
UNKNOWN_GOAL_KEY = -1


class DuplicateKeyError(ValueError):
    """Two members of a dimension received the same surrogate key."""


def filled(column: str) -> Column:
    """A text attribute with NULL shown as 'N/A'."""
    return F.coalesce(F.col(column), F.lit(UNKNOWN))


# Member attributes as the dimensions store them; the fact computes its keys
# from the same expressions over flat sales rows.
def customer_attributes() -> list[Column]:
    return [F.col("customer_id"), F.col("postal_key").alias("zip_code")]


def brand_attributes() -> list[Column]:
    return [F.col("brand_id"), filled("brand_desc").alias("brand_desc")]


def material_attributes() -> list[Column]:
    return [
        F.col("material_id"),
        F.col("b2b_status"),
        filled("material_packaging").alias("material_packaging"),
        filled("material_type").alias("material_type"),
    ]


def address_attributes() -> list[Column]:
    return [
        filled("postal_key").alias("zip_code"),
        filled("city").alias("city"),
        filled("state").alias("state"),
    ]


def customer_key() -> Column:
    return surrogate_key(*customer_attributes())


def brand_key() -> Column:
    return surrogate_key(*brand_attributes())


def material_key() -> Column:
    return surrogate_key(*material_attributes())


def address_key(zip_code: Column, city: Column, state: Column) -> Column:
    return surrogate_key(zip_code, city, state)


def goal_key(brand_desc: Column, year: Column) -> Column:
    return surrogate_key(brand_desc, year)


def dim_calendar(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    The day spine is generated by Spark (``sequence``), not on the driver.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )
    d = F.col("date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("week_day_name"),
        F.dayofweek(d).alias("day_of_week"),
        F.weekofyear(d).alias("week_year"),
        F.quarter(d).alias("quarter"),
        F.when(F.dayofweek(d).isin(1, 7), F.lit(1)).otherwise(F.lit(0)).alias("weekend"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )


def _members(rows: DataFrame, attributes: list[Column], key_name: str) -> DataFrame:
    members = rows.select(*attributes).distinct()
    names = members.columns
    return members.withColumn(key_name, surrogate_key(*[F.col(c) for c in names]))


def dim_customer(sales: DataFrame) -> DataFrame:
    """One member per customer and normalised postal key (NULL key kept)."""
    rows = sales.filter(F.col("customer_id").isNotNull())
    if "postal_key" not in rows.columns:
        rows = rows.withColumn("postal_key", normalize_postal_key(F.col("postal_code")))
    return _members(rows, customer_attributes(), "sk_customer")


def dim_address(flat: DataFrame) -> DataFrame:
    """One member per postal key with its city and state, NULLs shown as 'N/A'."""
    return _members(flat, address_attributes(), "sk_address")


def dim_material(sales: DataFrame) -> DataFrame:
    """One member per material and observed channel, packaging and type."""
    rows = sales.filter(F.col("material_id").isNotNull())
    return _members(rows, material_attributes(), "sk_material")


def dim_brand(sales: DataFrame) -> DataFrame:
    """One member per brand id and name as written."""
    rows = sales.filter(F.col("brand_id").isNotNull())
    return _members(rows, brand_attributes(), "sk_brand")


def dim_goal(goals: DataFrame) -> DataFrame:
    """Typed goal members keyed by (brand_desc, year), plus the unknown member.

    Sales without a goal point to the unknown member: brand_desc NULL, goal 0,
    year -1, key -1.  Call ``assert_no_goal_conflicts`` first: with two goals
    for one brand and year this would hold two members with one key.
    """
    members = typed_goals(goals).select(
        "brand_desc",
        F.col("goal_exact").cast("double").alias("goal"),
        "year",
        goal_key(F.col("brand_desc"), F.col("year")).alias("sk_goal"),
    )
    spark = goals.sparkSession
    unknown = spark.createDataFrame(
        [(None, 0.0, -1, UNKNOWN_GOAL_KEY)],
        "brand_desc string, goal double, year int, sk_goal bigint",
    )
    return members.unionByName(unknown)


def goal_members(goals: DataFrame) -> DataFrame:
    """Known goal members with their exact goal value, for joins and arithmetic."""
    return typed_goals(goals).select(
        "brand_desc",
        "year",
        F.col("goal_exact").cast("double").alias("goal"),
        "goal_exact",
        goal_key(F.col("brand_desc"), F.col("year")).alias("sk_goal"),
    )


def assert_unique_keys(dimension: DataFrame, key: str) -> None:
    """Raise when two members share a surrogate key.

    Run it on the stored dimension: the check then scans one column.
    """
    dupes = dimension.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise DuplicateKeyError(f"{key} {dupes[0][key]} is shared by several members")
