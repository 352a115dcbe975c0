"""Yearly targets of customers, from their share of a brand's sales the year before."""

from __future__ import annotations

import datetime as dt
import sys
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.numbers import MONEY
from tapline.operators.dimensions import CALENDAR_END, CALENDAR_START
from tapline.operators.facts import reject_reason
from tapline.operators.joins import join_measured, join_small

# Targets are divided in Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rounded(value: Fraction, places: int) -> float:
    """A fraction rounded half away from zero."""
    scaled = abs(value) * 10**places
    whole = (2 * scaled.numerator + scaled.denominator) // (2 * scaled.denominator)
    return (whole if value >= 0 else -whole) / 10**places


def target_of(goal: Decimal, base: Decimal, total: Decimal, actual: Decimal) -> tuple[float, float | None]:
    """The target and how much of it was reached; NULL for a target of 0."""
    target = Fraction(goal) * Fraction(base) / Fraction(total)
    return rounded(target, 2), rounded(Fraction(actual) / target, 4) if target else None


def customer_year_targets(
    typed: DataFrame, goals: DataFrame, goal_rows: int | None = None, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Each goal split over the customers who bought the brand the year before, and what they bought in its year.

    Only customers with a positive sum in the year before share a goal.  A sale
    counts for its own year and as the base of the next, so one aggregation
    gives both.  Goal times amount times amount can pass the 38 digits of a
    decimal, so the few rows left after it are divided as fractions in Python.
    """

    @F.pandas_udf("target_amount double, attainment double")
    def targets(goal: pd.Series, base: pd.Series, total: pd.Series, actual: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(target_of, goal, base, total, actual), columns=["target_amount", "attainment"], dtype="float64")

    counted = typed.filter(reject_reason(start, end).isNull() & F.col("brand_desc").isNotNull())
    used = F.array(*(F.struct((F.col("year") + after).alias("year"), F.lit(after == 1).alias("before")) for after in (0, 1)))
    sums = (
        counted.select("customer_id", "brand_desc", F.col("amount").cast(MONEY).alias("amount"), F.inline(used))
        .groupBy("customer_id", "brand_desc", "year")
        .agg(F.sum(F.when(F.col("before"), F.col("amount"))).alias("base"), F.sum(F.when(~F.col("before"), F.col("amount"))).alias("actual"))
        .filter("base > 0")
    )
    shared = join_small(sums, goals.select("brand_desc", "year", "goal_exact"), ["brand_desc", "year"], "inner", known_rows=goal_rows)
    totals = shared.groupBy("brand_desc", "year").agg(F.sum("base").alias("total"))
    actual = F.coalesce("actual", F.lit(0).cast(MONEY))
    return (
        join_measured(shared, totals, ["brand_desc", "year"])
        .withColumn("target", targets("goal_exact", "base", "total", actual))
        .select(
            "customer_id", "brand_desc", "year", F.col("base").cast("double").alias("base_amount"),
            "target.target_amount", actual.cast("double").alias("actual_amount"), "target.attainment",
        )
    )
