"""Quarter forecasts on sales that the fit hasn't seen."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapline.operators.cleaning import typed_sales
from tapline.operators.forecast import CUT_DAY, customer_quarter_forecast
from tapline.sources.tables import read_parquet_table


@pytest.mark.parametrize("cut", [CUT_DAY, dt.date(2025, 4, 1), dt.date(2024, 7, 1)])
def test_forecasts_beat_repeating_the_last_quarter(spark, data_dir, cut):
    typed = typed_sales(read_parquet_table(spark, f"{data_dir}/sf0.01", "sales_rows"))
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("actual_amount"))).alias(name)
    found = customer_quarter_forecast(typed, cut).agg(error("forecast_amount"), error("last_quarter_amount")).first()
    assert found.forecast_amount <= 0.95 * found.last_quarter_amount


def test_later_sales_change_no_forecast(spark, data_dir):
    typed = typed_sales(read_parquet_table(spark, f"{data_dir}/sf0.001", "sales_rows"))
    forecasts = lambda sales: {r.customer_id: r.forecast_amount for r in customer_quarter_forecast(sales).collect()}
    assert forecasts(typed) == forecasts(typed.filter(F.col("sale_date") < F.lit(CUT_DAY)))


def test_without_a_year_of_sales_the_last_quarter_is_repeated(spark):
    typed = spark.createDataFrame([(1, dt.date(2025, 8, 1), 5), (1, dt.date(2025, 12, 31), 7), (2, dt.date(2025, 10, 1), 9), (None, dt.date(2025, 8, 1), 1)], "customer_id long, sale_date date, amount int")
    assert [tuple(r) for r in customer_quarter_forecast(typed).collect()] == [(1, 5.0, 7.0, 5.0)]
