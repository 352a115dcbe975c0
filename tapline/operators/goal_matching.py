"""Sales whose brand name differs from a goal's only in how it is written."""

from __future__ import annotations

import datetime as dt
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.numbers import MONEY
from tapline.operators.dimensions import CALENDAR_END, CALENDAR_START
from tapline.operators.facts import reject_reason

# Names are composed in Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def plain_name(name: str) -> str:
    """A name without outer spaces, with composed accents and in lower case."""
    return unicodedata.normalize("NFC", name.strip(" ")).lower()


def plain_names(column: str) -> Column:
    """The plain names of a column, NULL for NULL."""

    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name, na_action="ignore")

    return F.pandas_udf(plain, "string")(column)


def goal_match_repair(typed: DataFrame, goals: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Brand names and years without a goal of exactly that name, but with goals of alike names.

    A goal is named only when it is the only one.  Sales are summed per name
    and year first; Spark has no function that composes accents, so Python
    sees each name once a year, not each sale.
    """
    named = typed.filter(reject_reason(start, end).isNull() & F.col("brand_desc").isNotNull())
    amount = F.coalesce(F.sum(F.col("amount").cast(MONEY)), F.lit(0)).cast("double")
    sums = named.groupBy("brand_desc", "year").agg(F.count("*").alias("lines"), amount.alias("amount"))
    open_sums = sums.join(goals.select("brand_desc", "year"), ["brand_desc", "year"], "left_anti")
    alike = goals.select(plain_names("brand_desc").alias("plain"), "year", F.struct("brand_desc", "goal").alias("found"))
    matched = open_sums.withColumn("plain", plain_names("brand_desc")).join(alike, ["plain", "year"])
    counted = matched.groupBy("brand_desc", "year", "lines", "amount").agg(F.count("*").alias("candidates"), F.min("found").alias("found"))
    only = lambda field: F.when(F.col("candidates") == 1, F.col(f"found.{field}"))
    return counted.select("brand_desc", "year", "candidates", only("brand_desc").alias("goal_desc"), only("goal").alias("goal"), "lines", "amount")
