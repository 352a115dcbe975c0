"""A small hand-computed case through the whole refined model.

The sales, goals and lookup replies below are made up for this test; the
expected values were worked out by hand from the model's rules.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tapline.operators import analytics, facts
from tapline.plans.model import SalesModel
from tapline.plans.refined import build_refined_model
from tapline.sources.tables import GOALS_SCHEMA, RESPONSES_SCHEMA, SALES_SCHEMA, Inputs

LOADED = dt.datetime(2025, 2, 1, 12, 0)
SALES = [
    # customer, postal code, day text, material, b2b, packaging, type, brand, brand name, amount
    (1, "01000-001", "2024-06-15", 100, True, "12", "can", 10, "Alpha", "100"),
    (1, "01000-001", "15/6/2024", 100, True, "12", "can", 10, "Alpha", "200"),
    (1, "01000-001", "2024-06-01", 200, False, "6", "bottle", 20, "Beta", "300"),
    (1, "01000-001", "1/4/2024", 200, False, "6", "bottle", 10, "Alpha", "50"),
    (1, "01000-001", "2024-03-31", 100, True, "12", "can", 10, "Alpha", "400"),
    (1, "01000-001", "2023-12-31", 100, True, "12", "can", 10, "Alpha", "1000"),
    (2, "01000001", "2024-02-29", 200, False, "6", "bottle", 10, "Alpha", "250"),
    (2, "01000001", "2025-01-10", 100, True, "12", "can", 10, "Alpha", "80"),
    (2, "01000001", "5/12/2024", 100, True, "12", "can", 20, "Beta", "-20"),
    (3, "99999999", "31/2/2024", 300, False, "n/a", None, 30, "Gamma", "70"),
    (4, "20000002", "2017-12-31", 300, False, "n/a", None, 30, "Gamma", "60"),
    (None, "20000002", "2024-05-05", 200, False, "6", "bottle", 20, "Beta", "10"),
]
GOALS = [("Alpha", "900", "2024"), ("Alpha", "2000", "2025"), ("Beta", "500", "2024"), ("Beta", "600", "2025")]
REPLIES = [
    ("01000001", dt.datetime(2025, 1, 1), 200, '{"localidade": "Northtown", "uf": "NT"}'),
    ("20000002", dt.datetime(2025, 1, 1), 200, '{"localidade": "Southport", "uf": "SP"}'),
    ("99999999", dt.datetime(2025, 1, 1), 200, '{"erro": true}'),
]


@pytest.fixture()
def model(spark, store):
    rows = [
        ("hand.xlsx", i + 2, c, p, d, m, b, pk, t, br, bd, Decimal(a), LOADED)
        for i, (c, p, d, m, b, pk, t, br, bd, a) in enumerate(SALES)
    ]
    inputs = Inputs(
        sales=spark.createDataFrame(rows, SALES_SCHEMA),
        goals=spark.createDataFrame(GOALS, GOALS_SCHEMA),
        responses=spark.createDataFrame(REPLIES, RESPONSES_SCHEMA),
    )
    return SalesModel(spark, inputs, store)


def test_flat_sales(model):
    flat = model.flat.collect()
    assert len(flat) == 12
    assert [r.customer_id for r in flat if r.sale_date is None] == [3]
    assert [r.customer_id for r in flat if r.city is None] == [3]
    keyed = {r.postal_code: r.postal_key for r in flat}
    assert keyed["01000-001"] == keyed["01000001"] == "01000001"


def test_fact_and_rejects(model):
    fact = model.fact_sales().collect()
    assert len(fact) == 8
    assert sum(r.amount for r in fact) == pytest.approx(2360)
    assert sum(1 for r in fact if r.sk_goal == -1) == 1
    rejects = model.fact_sales_rejects().collect()
    assert sorted(r.reason for r in rejects) == ["bad_date", "null_customer", "outside_calendar"]
    assert sum(r.amount for r in rejects) == 140


def test_active_customers_by_year(model):
    rows = analytics.active_customers_by_year(model.fact_exact()).collect()
    assert [(r.year, r.customers) for r in rows] == [(2025, 1), (2024, 2), (2023, 1)]


def test_customer_trailing_metrics(model):
    rows = {r.customer_id: tuple(r)[1:] for r in model.customer_trailing_metrics().collect()}
    assert rows == {
        1: (dt.date(2024, 6, 15), 125.0, 216.67, 0.25, 0.5),
        2: (dt.date(2025, 1, 10), 30.0, 30.0, 0.5, 0.5),
        3: (None, None, None, None, None),
        4: (dt.date(2017, 12, 31), 60.0, 60.0, 0.0, 0.0),
    }


def test_goal_allocation(model):
    allocation = model.goal_allocation()
    customers = model.dim_customer().select("sk_customer", "customer_id")
    brands = model.dim_brand().select("sk_brand", "brand_desc")
    named = allocation.join(customers, "sk_customer").join(brands, "sk_brand")
    rows = {
        (r.customer_id, r.brand_desc, r.year): (r.customer_amount, r.brand_amount, r.share, r.goal, r.allocated_goal)
        for r in named.collect()
    }
    assert rows == {
        (1, "Alpha", 2024): (750.0, 1000.0, 0.75, 900.0, 675.0),
        (2, "Alpha", 2024): (250.0, 1000.0, 0.25, 900.0, 225.0),
        (2, "Alpha", 2025): (80.0, 80.0, 1.0, 2000.0, 2000.0),
        (1, "Beta", 2024): (300.0, 280.0, 1.071429, 500.0, 535.71),
        (2, "Beta", 2024): (-20.0, 280.0, -0.071429, 500.0, -35.71),
    }


def test_zero_brand_total_gives_null_share(spark, store):
    rows = [
        ("z.xlsx", 2, 1, "01000001", "2024-01-05", 1, True, "6", "can", 1, "Alpha", Decimal("50"), LOADED),
        ("z.xlsx", 3, 2, "01000001", "2024-01-06", 1, True, "6", "can", 1, "Alpha", Decimal("-50"), LOADED),
    ]
    inputs = Inputs(
        sales=spark.createDataFrame(rows, SALES_SCHEMA),
        goals=spark.createDataFrame([("Alpha", "900", "2024")], GOALS_SCHEMA),
        responses=spark.createDataFrame([], RESPONSES_SCHEMA),
    )
    result = SalesModel(spark, inputs, store).goal_allocation().collect()
    assert len(result) == 2
    assert all(r.share is None and r.allocated_goal is None for r in result)


def test_three_equal_customers_split(spark, store):
    rows = [
        ("e.xlsx", i + 2, i + 1, "01000001", "2024-01-05", 1, True, "6", "can", 1, "Alpha", Decimal("10"), LOADED)
        for i in range(3)
    ]
    inputs = Inputs(
        sales=spark.createDataFrame(rows, SALES_SCHEMA),
        goals=spark.createDataFrame([("Alpha", "30000", "2024")], GOALS_SCHEMA),
        responses=spark.createDataFrame([], RESPONSES_SCHEMA),
    )
    result = SalesModel(spark, inputs, store).goal_allocation().collect()
    assert [(r.share, r.allocated_goal) for r in result] == [(0.333333, 9999.99)] * 3


def test_refined_build_writes_and_reruns_identically(model, spark):
    first = {r.table_name: r.rows for r in build_refined_model(model).collect()}
    assert first["com.sales_flat"] == 12
    assert first["ref.fact_sales"] == 8
    assert first["ref.dim_goal"] == 5
    keys_before = sorted(tuple(r) for r in model.store.read("ref.dim_customer").collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {r.table_name: r.rows for r in build_refined_model(model).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
    assert sorted(tuple(r) for r in model.store.read("ref.dim_customer").collect()) == keys_before


def test_conflicting_goals_stop_before_facts(spark, store):
    from tapline.operators.cleaning import GoalConflictError

    rows = [("c.xlsx", 2, 1, "01000001", "2024-01-05", 1, True, "6", "can", 1, "Alpha", Decimal("5"), LOADED)]
    inputs = Inputs(
        sales=spark.createDataFrame(rows, SALES_SCHEMA),
        goals=spark.createDataFrame([("Alpha", "900", "2024"), ("Alpha", "901", "2024")], GOALS_SCHEMA),
        responses=spark.createDataFrame([], RESPONSES_SCHEMA),
    )
    model = SalesModel(spark, inputs, store)
    with pytest.raises(GoalConflictError):
        build_refined_model(model)
    assert not store.exists("ref.fact_sales")


def test_fact_plus_rejects_equals_flat(model):
    flat_total = model.flat.agg(F.sum("amount")).first()[0]
    fact_total = model.fact_exact().agg(F.sum("amount")).first()[0]
    reject_total = facts.fact_sales_rejects(model.flat).agg(F.sum("amount")).first()[0]
    assert fact_total + reject_total == flat_total
