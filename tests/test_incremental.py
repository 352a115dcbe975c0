"""Incremental loads: batches, reruns and stops.

The sales lines, replies and workbooks are made up for the test.
"""

import datetime as dt

import pytest
from decimal import Decimal

from pyspark.sql import functions as F
from tapline.plans.model import SalesModel
from tapline.sources.tables import GOALS_SCHEMA, RESPONSES_SCHEMA, SALES_SCHEMA, Inputs

EARLY = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)
LATE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def sales_rows():
    rows = []
    for i in range(40):
        loaded = EARLY if i < 25 else LATE
        day = f"2023-05-{1 + i % 20:02d}" if i % 3 else f"{1 + i % 20}/12/2023"
        rows.append(
            (f"f{i % 5}_{loaded.year}.xlsx", i + 2, 100 + i % 7, f"0100000{i % 3}", day, 10 + i % 4,
             i % 2 == 0, "6", "can", 1 + i % 2, "Alpha" if i % 2 == 0 else "Beta", Decimal(f"{i}.25"), loaded)
        )
    # a late row for a day that the first batch already loaded
    rows.append(("late.xlsx", 2, 100, "01000000", "2023-05-01", 10, True, "6", "can", 1, "Alpha", Decimal("7.50"), LATE))
    return rows


def make_model(spark, store):
    inputs = Inputs(
        sales=spark.createDataFrame(sales_rows(), SALES_SCHEMA),
        goals=spark.createDataFrame([("Alpha", "100", "2023")], GOALS_SCHEMA),
        responses=spark.createDataFrame([], RESPONSES_SCHEMA),
    )
    return SalesModel(spark, inputs, store)


def as_set(df):
    return sorted((r.sk_customer, r.sk_brand, r.date, r.sk_material, r.sk_goal, round(r.amount, 2)) for r in df.collect())


def stored(members):
    """The rows with their key first."""
    return sorted((tuple(r[c] for c in sorted(members.columns, key=lambda c: not c.startswith("sk_"))) for r in members.collect()), key=str)


def test_two_staging_runs_equal_one_decode(spark, data_dir):
    from tapline.plans import jobs

    folder = f"{data_dir}/sf0.01"
    staged = sorted(tuple(r) for r in jobs.run_incremental_workbook_ingest(spark, folder).collect())
    decoded = sorted(tuple(r) for r in jobs.run_xlsx_ingest(spark, folder).collect())
    assert staged == decoded
    assert len(staged) > 0
