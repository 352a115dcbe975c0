"""Rounding ties and damaged cells."""

import datetime as dt
from decimal import Decimal

import pytest

from tapline.functions.numbers import parse_packaging
from tapline.operators.analytics import customer_trailing_metrics


def test_a_mean_of_thirds_that_is_a_tie_rounds_up(spark):
    months = {1: [("0.01", 1), ("0.00", 2)], 2: [("0.01", 1), ("0.00", 2)], 3: [("0.05", 1), ("0.00", 5)]}
    rows = [(7, dt.date(2024, month, 5), Decimal(amount), False) for month, lines in months.items() for amount, times in lines for _ in range(times)]
    sales = spark.createDataFrame(rows, "customer_id long, sale_date date, amount decimal(18,2), b2b_status boolean")
    assert customer_trailing_metrics(sales).first().avg_amount_3m == 0.01


def test_a_line_break_after_the_digits_is_no_number(spark):
    rows = spark.createDataFrame([("12\n",), ("12",)], "text string")
    assert [r[0] for r in rows.select(parse_packaging(rows.text.substr(1, 9))).collect()] == [None, 12]
