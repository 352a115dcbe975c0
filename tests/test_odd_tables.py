"""Jobs over the odd tables: nulls, repeated rows, repeated keys, conflicting goals."""

import os

import pytest
from pyspark.sql import functions as F

from tapline.operators.cleaning import GoalConflictError
from tapline.plans import jobs


@pytest.fixture(autouse=True)
def needs_odd_tables(data_dir):
    if not os.path.isdir(f"{data_dir}/odd"):
        pytest.skip("no odd tables beside the scale folders")


# Jobs that need no goals must run whatever the goals file holds.
GOAL_FREE = [
    "sale_date_parsing",
    "postal_key_normalization",
    "packaging_cast",
    "sales_rows_dedupe",
    "goal_validation",
    "postal_enrichment",
    "fact_sales_rejects",
    "customer_trailing_metrics",
    "customer_monthly_summary",
    "sales_reconciliation",
    "dim_customer",
    "dim_address",
    "dim_material",
    "dim_brand",
    "load_audit_by_file",
    "customer_multi_address",
    "material_channel_conflicts",
    "brand_name_conflicts",
    "unresolved_postal_codes",
    "b2b_share_by_brand_year",
    "returns_by_brand_year",
    "new_customers_by_year",
    "late_sales_by_load_month",
    "customer_recency",
]
# Jobs built on goal members stop when one brand and year has two goals.
GOAL_BOUND = ["flat_sales", "fact_sales", "dim_goal", "goal_allocation", "refined_model_build"]


@pytest.mark.parametrize("name", GOAL_FREE)
def test_goal_free_jobs_run(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    result = getattr(jobs, f"run_{name}")(spark, folder)
    assert result.count() >= 0


@pytest.mark.parametrize("name", GOAL_BOUND)
def test_goal_bound_jobs_stop_on_conflicts(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    with pytest.raises(GoalConflictError):
        getattr(jobs, f"run_{name}")(spark, folder).count()


def test_dedupe_keeps_one_row_per_line(spark, data_dir):
    folder = f"{data_dir}/odd"
    result = jobs.run_sales_rows_dedupe(spark, folder)
    assert result.count() == result.select("source_file", "row_num").distinct().count()
    raw = spark.read.parquet(f"{folder}/sales_rows.parquet")
    assert result.count() == raw.select("source_file", "row_num").distinct().count()


def test_reconciliation_adds_up(spark, data_dir):
    rows = {r.outcome: r for r in jobs.run_sales_reconciliation(spark, f"{data_dir}/odd").collect()}
    parts = [r for name, r in rows.items() if name != "total"]
    assert sum(r.rows for r in parts) == rows["total"].rows
    assert abs(sum(r.amount or 0 for r in parts) - rows["total"].amount) < 1e-6 * max(1, abs(rows["total"].amount))
    raw = spark.read.parquet(f"{data_dir}/odd/sales_rows.parquet")
    assert rows["total"].rows == raw.count()
    assert rows["total"].amount == pytest.approx(float(raw.agg(F.sum("amount")).first()[0]))
