"""The refined build: staged inputs to the flat table, dimensions and facts.

Order matters for restartability and cost: goals are checked first (a conflict
stops the run before anything is written), the postal lookup is stored before
the flat table, and every later table is built from the stored flat table.
Each write replaces its table, and keys are hashes of member attributes, so a
rerun -- from the start or after a stop at any table -- leaves the same rows
and keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.numbers import MONEY
from tapline.operators import analytics, dimensions, facts
from tapline.plans.model import FLAT_TABLE, SalesModel

REFINED_TABLES = [
    FLAT_TABLE,
    "ref.dim_calendar",
    "ref.dim_customer",
    "ref.dim_address",
    "ref.dim_material",
    "ref.dim_brand",
    "ref.dim_goal",
    "ref.fact_sales",
    "ref.fact_sales_rejects",
    "ref.fact_sales_agg",
    "ref.fact_sales_goal",
]


def build_refined_model(model: SalesModel) -> DataFrame:
    """Write the eleven refined tables and return (table_name, rows) for each."""
    model.goal_rows  # raises on conflicting goals before anything is written
    spark = model.spark
    counts: list[tuple[str, int]] = []

    def keep(table: str, stored: DataFrame) -> DataFrame:
        counts.append((table, stored.count()))
        return stored

    model.lookup  # resolve and store postal keys before the flat table
    flat = keep(FLAT_TABLE, model.write(model.flat, FLAT_TABLE))
    keep("ref.dim_calendar", model.write(model.dim_calendar(), "ref.dim_calendar"))
    keep("ref.dim_customer", model.write_dimension(dimensions.dim_customer(flat), "ref.dim_customer", "sk_customer"))
    keep("ref.dim_address", model.write_dimension(dimensions.dim_address(flat), "ref.dim_address", "sk_address"))
    keep("ref.dim_material", model.write_dimension(dimensions.dim_material(flat), "ref.dim_material", "sk_material"))
    keep("ref.dim_brand", model.write_dimension(dimensions.dim_brand(flat), "ref.dim_brand", "sk_brand"))
    keep("ref.dim_goal", model.write_dimension(model.dim_goal(), "ref.dim_goal", "sk_goal"))
    start, end = model.calendar_start, model.calendar_end
    fact = keep("ref.fact_sales", model.write(facts.fact_sales(flat, start, end), "ref.fact_sales"))
    # The stored amounts are exact sums of cents, so they convert back to
    # decimals exactly; the allocation reads the stored fact, not the flat rows.
    fact_exact = fact.withColumn("amount", F.col("amount").cast(MONEY))
    keep("ref.fact_sales_rejects", model.write(facts.fact_sales_rejects(flat, start, end), "ref.fact_sales_rejects"))
    keep("ref.fact_sales_agg", model.write(analytics.customer_trailing_metrics(flat), "ref.fact_sales_agg"))
    keep(
        "ref.fact_sales_goal",
        model.write(analytics.goal_allocation(fact_exact, model.goal_members, model.goal_rows), "ref.fact_sales_goal"),
    )
    return spark.createDataFrame(counts, "table_name string, rows bigint")
