"""Analytics over the flat sales and the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.numbers import MONEY, exact_ratio, mean_ratio, round_mean
from tapline.functions.times import month_index
from tapline.operators.dimensions import UNKNOWN_GOAL_KEY
from tapline.operators.joins import join_measured, join_small

TRAILING_MONTHS = (3, 6)


def customer_months(flat: DataFrame) -> DataFrame:
    """Per customer and sale month: exact sums, counts and the latest day.

    Rows without a parsed date form one group per customer with a NULL month,
    which keeps customers whose every date failed.  Partial aggregation runs
    before the shuffle, so a hot customer costs one row per task and month.
    """
    amount = F.col("amount").cast(MONEY)
    b2b = F.coalesce(F.col("b2b_status"), F.lit(False))
    return (
        flat.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.trunc("sale_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("amount").alias("amount_lines"),
            F.sum(amount).alias("amount"),
            F.sum(F.when(b2b, amount).otherwise(F.lit(0).cast(MONEY))).alias("b2b_amount"),
            F.max("sale_date").alias("last_day"),
        )
    )


def _month_values(months: DataFrame) -> DataFrame:
    # Exact monthly mean and B2B share (decimals with at least 18 places).
    total = F.col("amount")
    return months.withColumns(
        {
            "month_mean": F.when(
                F.col("amount_lines") > 0,
                mean_ratio(total, F.col("amount_lines")),
            ),
            "month_share": F.when(
                total > 0, mean_ratio(F.coalesce(F.col("b2b_amount"), F.lit(0)), total)
            ).otherwise(F.lit(0)),
        }
    )


def customer_monthly_summary(flat: DataFrame) -> DataFrame:
    """Per customer and calendar month: lines, totals, mean line and B2B share."""
    months = customer_months(flat).filter(F.col("month").isNotNull())
    amount = F.col("amount").cast("double")
    b2b = F.coalesce(F.col("b2b_amount"), F.lit(0)).cast("double")
    return months.select(
        "customer_id",
        "month",
        "lines",
        amount.alias("amount"),
        b2b.alias("b2b_amount"),
        F.when(F.col("amount_lines") > 0, amount / F.col("amount_lines")).alias("mean_amount"),
        F.when(F.col("amount") > 0, b2b / amount).otherwise(F.lit(0.0)).alias("b2b_share"),
    )


def customer_trailing_metrics(flat: DataFrame, windows: tuple[int, ...] = TRAILING_MONTHS) -> DataFrame:
    """Last purchase and trailing mean sale and B2B share per customer.

    The N-month window is the month of the customer's own last purchase and
    the N-1 months before it.  Values are unweighted means of the monthly
    values, months without sales skipped, rounded half away from zero.  The
    window over customers sees at most one row per month of a customer.
    """
    return trailing_metrics_from_months(customer_months(flat), windows)


def trailing_metrics_from_months(months: DataFrame, windows: tuple[int, ...] = TRAILING_MONTHS) -> DataFrame:
    """Trailing metrics from per customer-month sums (see ``customer_months``)."""
    months = _month_values(months)
    per_customer = Window.partitionBy("customer_id")
    with_last = months.withColumn("last_purchase", F.max("last_day").over(per_customer))
    lag = month_index(F.col("last_purchase")) - month_index(F.col("month"))
    aggregates = [F.max("last_purchase").alias("last_purchase")]
    for n in windows:
        inside = (lag >= 0) & (lag < n)
        aggregates.append(round_mean(F.when(inside, F.col("month_mean")), 2).alias(f"avg_amount_{n}m"))
    for n in windows:
        inside = (lag >= 0) & (lag < n)
        aggregates.append(round_mean(F.when(inside, F.col("month_share")), 4).alias(f"b2b_share_{n}m"))
    return with_last.groupBy("customer_id").agg(*aggregates)


def active_customers_by_year(fact: DataFrame) -> DataFrame:
    """Distinct customer members with fact rows per year, newest year first."""
    return (
        fact.groupBy(F.year("date").alias("year"))
        .agg(F.count_distinct("sk_customer").alias("customers"))
        .orderBy(F.col("year").desc())
    )


def goal_allocation(fact_exact: DataFrame, goals: DataFrame, goal_rows: int | None = None) -> DataFrame:
    """Split each brand-year goal across customers by their share of its sales.

    ``fact_exact`` is the fact with decimal amounts; ``goals`` holds one row per
    known goal member with ``sk_goal`` and ``goal_exact``.  Brand totals are a
    small aggregate (brands times years) joined back, rather than a window
    that would put each brand-year in one task.
    """
    with_goal = fact_exact.filter(F.col("sk_goal") != UNKNOWN_GOAL_KEY)
    per_customer = with_goal.groupBy(
        "sk_customer", "sk_brand", F.year("date").alias("year"), "sk_goal"
    ).agg(F.sum("amount").alias("customer_amount"))
    per_brand = per_customer.groupBy("sk_brand", "year").agg(F.sum("customer_amount").alias("brand_amount"))
    joined = join_measured(per_customer, per_brand, ["sk_brand", "year"], "inner")
    goal_values = goals.select("sk_goal", "goal", "goal_exact")
    joined = join_small(joined, goal_values, "sk_goal", "inner", known_rows=goal_rows)
    share = F.round(exact_ratio(F.col("customer_amount"), F.col("brand_amount")), 6)
    # Both factors fit 18 digits with 6 places, so the product is exact.
    allocated = F.round(share.cast("decimal(18,6)") * F.col("goal_exact").cast("decimal(18,6)"), 2)
    return joined.select(
        "sk_customer",
        "sk_brand",
        "year",
        F.col("customer_amount").cast("double").alias("customer_amount"),
        F.col("brand_amount").cast("double").alias("brand_amount"),
        share.cast("double").alias("share"),
        F.col("goal").cast("double").alias("goal"),
        allocated.cast("double").alias("allocated_goal"),
    )
