"""What each customer will buy in the next quarter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.numbers import MONEY
from tapline.functions.times import month_index
from tapline.operators.dimensions import CALENDAR_START

CUT_DAY = dt.date(2025, 10, 1)
#: Quarters whose mean a forecast may start from, and what it may be multiplied by.
SPANS = (1, 2, 4, 8)
FACTORS = tuple(f / 20 for f in range(10, 31))
#: Quarters in a year: the forecast is fitted on the same season a year before.
SEASON = 4


def customer_quarters(typed: DataFrame, cut: dt.date = CUT_DAY, start: dt.date = CALENDAR_START) -> DataFrame:
    """Summed amounts per customer and quarter, counted from the one that begins on the cut day."""
    quarter = F.floor((month_index(F.col("sale_date")) - month_index(F.lit(cut))) / 3).cast("int")
    usable = typed.filter(F.col("customer_id").isNotNull() & (F.col("sale_date") >= F.lit(start)))
    amount = F.coalesce(F.sum(F.col("amount").cast(MONEY)), F.lit(0)).cast("double")
    return usable.select("customer_id", quarter.alias("quarter"), "amount").filter("quarter <= 0").groupBy("customer_id", "quarter").agg(amount.alias("amount"))


def fitted_forecast(quarters: DataFrame) -> tuple[int, float]:
    """The span and factor that would have forecast the season before best, by mean absolute error.

    Only quarters before the forecast one are read.  Without a year of sales
    the last quarter is repeated.
    """
    actual = F.coalesce(F.sum(F.when(F.col("quarter") == -SEASON, F.col("amount"))), F.lit(0.0)).alias("actual")
    past = quarters.filter(F.col("quarter") <= -SEASON).groupBy("customer_id").agg(F.min("quarter").alias("first"), actual, *_means(-SEASON))
    errors = [F.avg(F.abs(F.col(f"mean_{span}") * factor - F.col("actual"))).alias(f"{span}|{factor}") for span in SPANS for factor in FACTORS]
    found = past.filter(F.col("first") < -SEASON).agg(*errors).first().asDict()
    known = {name: error for name, error in found.items() if error is not None}
    if not known:
        return 1, 1.0
    span, factor = min(known, key=known.get).split("|")
    return int(span), float(factor)


def _means(quarter: int) -> list:
    """Mean amounts of the quarters before one, per span."""
    inside = lambda span: F.col("quarter").between(quarter - span, quarter - 1)
    return [(F.coalesce(F.sum(F.when(inside(span), F.col("amount"))), F.lit(0.0)) / span).alias(f"mean_{span}") for span in SPANS]


def customer_quarter_forecast(typed: DataFrame, cut: dt.date = CUT_DAY, start: dt.date = CALENDAR_START) -> DataFrame:
    """Per customer with sales before the cut day: the last quarter's amount, the next one's, and its forecast.

    The forecast is a multiple of the customer's mean over some quarters; which
    ones, and the multiple, are fitted on the same season a year before.  Rows
    from the cut day on only count toward ``actual_amount``.
    """
    quarters = customer_quarters(typed, cut, start)
    span, factor = fitted_forecast(quarters)
    of = lambda quarter: F.coalesce(F.sum(F.when(F.col("quarter") == quarter, F.col("amount"))), F.lit(0.0))
    sums = quarters.groupBy("customer_id").agg(F.min("quarter").alias("first"), of(-1).alias("last_quarter_amount"), of(0).alias("actual_amount"), *_means(0))
    return sums.filter("first < 0").select(
        "customer_id", "last_quarter_amount", "actual_amount", F.round(F.col(f"mean_{span}") * factor, 2).alias("forecast_amount")
    )
