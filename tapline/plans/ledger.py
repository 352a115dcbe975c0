"""A ledger of brand sales: what each load month added, never changed afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.numbers import MONEY
from tapline.functions.times import utc_date
from tapline.operators.dimensions import CALENDAR_END, CALENDAR_START
from tapline.sources.store import TableStore

LEDGER_TABLE = "ref.brand_postings"
POSTED_TABLE = "ref.brand_posted_months"
#: Months are numbers such as 202401, since Spark reads other partition names as dates.
LEDGER_DDL = "posting int, load_month string, sale_month string, brand_id bigint, lines bigint, posted_amount decimal(28,2)"
POSTED_DDL = "posting int, load_month string"


def month_postings(typed: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Lines and amount per load month, sale month and brand."""
    usable = typed.filter(F.col("brand_id").isNotNull() & F.col("sale_date").between(start, end))
    loaded = utc_date(F.col("loaded_at"))
    months = usable.select((F.year(loaded) * 100 + F.month(loaded)).alias("posting"), F.date_format(loaded, "yyyy-MM").alias("load_month"), F.date_format("sale_date", "yyyy-MM").alias("sale_month"), "brand_id", "amount")
    amount = F.coalesce(F.sum(F.col("amount").cast(MONEY)), F.lit(0)).cast(MONEY)
    return months.groupBy("posting", "load_month", "sale_month", "brand_id").agg(F.count("*").alias("lines"), amount.alias("posted_amount"))


def post_months(store: TableStore, typed: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> None:
    """Append the load months that the ledger lacks.

    A month's postings are one partition, and count once the month is listed as
    posted.  After a stop in between, the next call writes the same partitions
    again.  Posted months are never written again, whatever the sales say now.
    """
    postings = month_postings(typed, start, end)
    open_only = lambda rows: rows.join(store.read(POSTED_TABLE, POSTED_DDL).select("posting"), "posting", "left_anti") if store.exists(POSTED_TABLE) else rows
    store.insert_partitions(open_only(postings), LEDGER_TABLE, LEDGER_DDL, ["posting"])
    months = open_only(store.read(LEDGER_TABLE, LEDGER_DDL)).select("posting", "load_month").distinct()
    store.insert_partitions(months, POSTED_TABLE, POSTED_DDL, ["posting"])


def posted_ledger(store: TableStore) -> DataFrame:
    """The ledger, each row with what a report drawn after its load showed for the sale month."""
    posted = store.read(LEDGER_TABLE, LEDGER_DDL).join(store.read(POSTED_TABLE, POSTED_DDL).select("posting"), "posting", "left_semi")
    so_far = F.sum("posted_amount").over(Window.partitionBy("brand_id", "sale_month").orderBy("load_month"))
    return posted.withColumn("reported_amount", so_far.cast("double")).select(
        "load_month", "sale_month", "brand_id", "lines", F.col("posted_amount").cast("double").alias("posted_amount"), "reported_amount"
    )
