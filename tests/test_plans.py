"""Plan shape: no Python in the hot path, pruned scans, checked broadcasts."""

import contextlib
import io

import pytest

from tapline.operators import cleaning, reports
from tapline.operators.joins import join_small
from tapline.plans.model import SalesModel

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return SalesModel.from_folder(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize("build", ["fact_sales", "customer_trailing_metrics", "goal_allocation", "flat"])
def test_model_queries_stay_in_the_jvm(model, build):
    df = getattr(model, build)
    df = df if not callable(df) else df()
    text = plan_text(df)
    assert not any(node in text for node in PYTHON_NODES), text


def test_trailing_metrics_reads_only_needed_columns(model):
    text = plan_text(model.customer_trailing_metrics())
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("material_type" not in line and "brand_desc" not in line for line in schemas)
    assert "PushedFilters: [IsNotNull(customer_id)]" in text


def test_fact_is_one_aggregation_without_dimension_joins(model):
    text = plan_text(model.fact_sales())
    assert text.count("Arguments: hashpartitioning(sk_customer") == 1
    assert "SortMergeJoin" not in text


def test_small_side_is_broadcast_only_under_the_limit(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan_text(join_small(big, small, "k", "inner", row_limit=100))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(join_small(big, small, "k", "inner", row_limit=5))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "BroadcastHashJoin" not in text


def steps(df) -> list[str]:
    """The steps of the plan, last one first."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().splitlines()


def test_a_join_on_member_keys_hashes_no_row_to_filter_it(model):
    filters = [line for line in steps(reports.monthly_brand_sales(model.fact_exact(), model.dim_brand(), model.dim_material(), model.dim_customer())) if " Filter " in line]
    assert filters and not any("md5" in line for line in filters)


def test_each_postal_key_is_placed_once(model):
    plan = steps(model.dim_address())
    join = next(i for i, line in enumerate(plan) if "Join" in line)
    assert any("Aggregate" in line for line in plan[join:])


def test_lines_are_shuffled_before_copies_are_sought(model):
    plan = steps(cleaning.dedupe_sales_rows(model.inputs.sales.coalesce(1).limit(1000)))
    shuffle = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning" in line)
    assert not any("Aggregate" in line for line in plan[shuffle:])


def test_the_load_audit_counts_lines_in_blocks(spark):
    row = "'a.xlsx' source_file, cast(id % 130 as int) row_num, 1.5bd amount, timestamp'2024-05-06' loaded_at, date'2024-05-01' sale_date"
    audit = reports.load_audit_by_file(spark.range(200).selectExpr(*row.split(", ")))
    assert [(r.lines, r.distinct_lines, r.amount) for r in audit.collect()] == [(200, 130, 300.0)]
    assert not any("Aggregate(keys=[" in line and "row_num#" in line.split("]")[0] for line in steps(audit))
