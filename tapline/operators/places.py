"""Where customers were, and sales placed by that."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.operators.dimensions import CALENDAR_END, CALENDAR_START
from tapline.operators.facts import reject_reason


def customer_address_history(typed: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The periods in which each customer had each postal key, without gaps or overlaps.

    A day's key is the one with most rows, the smallest of equally frequent
    ones.  A period ends the day before the next one starts; the last is open.
    Rows are counted per day first, so a customer is ordered by days, not rows.
    """
    usable = typed.filter(F.col("customer_id").isNotNull() & F.col("postal_key").isNotNull() & F.col("sale_date").between(start, end))
    counted = usable.groupBy("customer_id", "sale_date", "postal_key").agg(F.count("*").alias("rows"))
    first = F.min(F.struct((-F.col("rows")).alias("rows"), "postal_key"))["postal_key"]
    days = counted.groupBy("customer_id", "sale_date").agg(first.alias("zip_code"))
    in_order = Window.partitionBy("customer_id").orderBy("sale_date")
    changes = days.withColumn("before", F.lag("zip_code").over(in_order)).filter("before is null or before != zip_code")
    until = F.date_sub(F.lead("sale_date").over(in_order), 1)
    return changes.select("customer_id", "zip_code", F.col("sale_date").alias("valid_from"), until.alias("valid_to"))


def keys_by_day(days: DataFrame, history: DataFrame) -> DataFrame:
    """The postal key of each customer and day; before the first period, that of the first.

    Days and period starts are merged in order of time and each day takes the
    last start before it, so no day is compared with several periods.
    """
    starts = history.select("customer_id", F.col("valid_from").alias("sale_date"), "zip_code", F.lit(0).alias("kind"))
    asked = days.select("customer_id", "sale_date", F.lit(None).cast("string").alias("zip_code"), F.lit(1).alias("kind")).distinct()
    order = Window.partitionBy("customer_id").orderBy("sale_date", "kind")
    last = F.last("zip_code", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("zip_code", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    merged = starts.unionByName(asked).withColumn("filled_key", F.coalesce(last, first))
    return merged.filter("kind = 1").select("customer_id", "sale_date", "filled_key")


def sales_location_backfill(
    typed: DataFrame, lookup: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Fact sales without a postal key, with the key and place their customer had on that day."""
    homeless = typed.filter(reject_reason(start, end).isNull() & F.col("postal_key").isNull())
    days = keys_by_day(homeless, customer_address_history(typed, start, end))
    places = days.join(lookup.select(F.col("postal_key").alias("filled_key"), "city", "state"), "filled_key", "left")
    return homeless.join(places, ["customer_id", "sale_date"]).select(
        "source_file", "row_num", "customer_id", "sale_date", "amount", "filled_key", "city", "state"
    )
