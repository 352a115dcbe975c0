"""Approximate counts and quantiles against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from tapline.operators import analytics, approx
from tapline.plans.model import SalesModel


def test_distinct_estimates_within_bounds(spark, data_dir):
    model = SalesModel.from_folder(spark, f"{data_dir}/sf0.01")
    fact = model.fact_exact()
    exact = {r.year: r.customers for r in analytics.active_customers_by_year(fact).collect()}
    estimated = {r.year: r.customers_estimate for r in approx.approx_active_customers_by_year(fact).collect()}
    assert estimated.keys() == exact.keys()
    for year, count in exact.items():
        if count < 100:
            assert estimated[year] == count
        else:
            assert abs(estimated[year] - count) <= 0.05 * count


def test_brand_month_estimates_within_bounds(spark, data_dir):
    model = SalesModel.from_folder(spark, f"{data_dir}/sf0.01")
    brands, customers = model.dim_brand(), model.dim_customer()
    estimated = approx.approx_active_customers_by_brand_month(model.fact_exact(), brands, customers)
    exact = (
        model.fact_exact()
        .join(customers, "sk_customer")
        .join(brands, "sk_brand")
        .groupBy("brand_id", "brand_desc", F.date_format("date", "yyyy-MM").alias("year_month"))
        .agg(F.count_distinct("customer_id").alias("n"))
    )
    joined = exact.join(estimated, ["brand_id", "brand_desc", "year_month"], "full_outer").collect()
    assert all(r.n is not None and r.customers_estimate is not None for r in joined)
    for r in joined:
        assert r.customers_estimate == r.n if r.n < 100 else abs(r.customers_estimate - r.n) <= 0.05 * r.n


def test_quantiles_are_members_near_the_exact_rank(spark, data_dir):
    model = SalesModel.from_folder(spark, f"{data_dir}/sf0.01")
    typed = model.typed_sales()
    result = {(r.brand_id, r.year): r for r in approx.approx_customer_amount_quantiles(typed).collect()}
    amounts = (
        typed.filter(
            F.col("customer_id").isNotNull() & F.col("brand_id").isNotNull()
            & F.col("sale_date").isNotNull() & F.col("amount").isNotNull()
        )
        .groupBy("brand_id", "year", "customer_id")
        .agg(F.sum("amount").cast("double").alias("a"))
        .groupBy("brand_id", "year")
        .agg(F.sort_array(F.collect_list("a")).alias("values"))
        .collect()
    )
    assert len(amounts) == len(result)
    for row in amounts:
        values, n = row["values"], len(row["values"])
        got = result[(row.brand_id, row.year)]
        assert got.customers == n
        for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{value} is not a customer amount"
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)
