"""Runnable jobs: each takes a session and the folder of staged inputs.

A job reads ``<folder>/<table>.parquet`` inputs, builds what it needs through
``SalesModel`` and returns a DataFrame.  Jobs that own a model table write it
(replacing earlier contents) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.operators import analytics, approx, cleaning, forecast, goal_matching, masters, places, reports, targets
from tapline.plans.model import FLAT_TABLE, SalesModel
from tapline.plans import incremental, landing_model, ledger, postal_refresh, staging
from tapline.plans.refined import build_refined_model
from tapline.sources import landing as landing_source
from tapline.sources import workbook
from tapline.sources.lookup_service import answers_from
from tapline.sources.store import TableStore
from tapline.sources.tables import read_parquet_table


def _model(spark: SparkSession, folder: str) -> SalesModel:
    return SalesModel.from_folder(spark, folder)


def _first_load(spark: SparkSession, folder: str) -> SalesModel:
    """A model with a store of its own: a job that shows two loads must not find those of an earlier run."""
    model = _model(spark, folder)
    model.store = TableStore(spark, model.store.scratch("loads"))
    return model


# -- value-level cleaning ---------------------------------------------------


def run_sale_date_parsing(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.sale_date_parsing(_model(spark, folder).inputs.sales)


def run_postal_key_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.postal_key_normalization(_model(spark, folder).inputs.sales)


def run_packaging_cast(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.packaging_cast(_model(spark, folder).inputs.sales)


def run_sales_rows_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedupe_sales_rows(_model(spark, folder).inputs.sales)


def run_sale_date_recovery(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return cleaning.sale_date_recovery(model.inputs.sales, model.calendar_start)


def run_material_master(spark: SparkSession, folder: str) -> DataFrame:
    return masters.material_master(cleaning.dedupe_sales_rows(_model(spark, folder).inputs.sales))


def run_goal_validation(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.goal_validation(_model(spark, folder).inputs.goals)


# -- enrichment and flat table ----------------------------------------------


def run_postal_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).postal_enrichment()


def run_flat_sales(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return model.write(model.flat, FLAT_TABLE)


# -- dimensions ------------------------------------------------------------------


def run_dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return model.write(model.dim_calendar(), "ref.dim_calendar")


def run_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return model.write_dimension(model.dim_customer(), "ref.dim_customer", "sk_customer")


def run_dim_address(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return model.write_dimension(model.dim_address(), "ref.dim_address", "sk_address")


def run_dim_material(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return model.write_dimension(model.dim_material(), "ref.dim_material", "sk_material")


def run_dim_brand(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return model.write_dimension(model.dim_brand(), "ref.dim_brand", "sk_brand")


def run_dim_goal(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return model.write_dimension(model.dim_goal(), "ref.dim_goal", "sk_goal")


# -- facts and analytics -----------------------------------------------------


def run_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    model.write(model.fact_sales_rejects(), "ref.fact_sales_rejects")
    return model.write(model.fact_sales(), "ref.fact_sales")


def run_fact_sales_rejects(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return model.write(model.fact_sales_rejects(), "ref.fact_sales_rejects")


def run_customer_trailing_metrics(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return model.write(model.customer_trailing_metrics(), "ref.fact_sales_agg")


def run_active_customers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.active_customers_by_year(_model(spark, folder).customer_days())


def run_goal_allocation(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return model.write(model.goal_allocation(), "ref.fact_sales_goal")


def run_customer_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_monthly_summary(_model(spark, folder).typed_sales())


def run_refined_model_build(spark: SparkSession, folder: str) -> DataFrame:
    return build_refined_model(_model(spark, folder))


# -- reports -----------------------------------------------------------------


def run_sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return reports.sales_reconciliation(model.typed_sales(), model.calendar_start, model.calendar_end)


def run_referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    dims = {
        "sk_customer": model.dim_customer(),
        "sk_brand": model.dim_brand(),
        "sk_material": model.dim_material(),
        "sk_goal": model.dim_goal(),
        "date": model.dim_calendar(),
    }
    return reports.referential_integrity_report(model.fact_sales(), model.goal_allocation(), dims)


def run_load_audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return reports.load_audit_by_file(_model(spark, folder).typed_sales())


def run_late_sales_by_load_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_sales_by_load_month(_model(spark, folder).typed_sales())


def run_postal_keys_to_request(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _model(spark, folder).inputs
    return reports.postal_keys_to_request(inputs.sales, inputs.responses)


def run_unresolved_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return reports.unresolved_postal_codes(model.inputs.sales, model.lookup)


def run_customer_multi_address(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_multi_address(_model(spark, folder).inputs.sales)


def run_material_channel_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.material_channel_conflicts(_model(spark, folder).inputs.sales)


def run_brand_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_name_conflicts(_model(spark, folder).inputs.sales)


def run_unmatched_goal_sales(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return reports.unmatched_goal_sales(model.flat, model.goal_members)


def run_goal_attainment(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return reports.goal_attainment(model.fact_exact(), model.goal_members)


def run_customer_year_targets(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return targets.customer_year_targets(model.typed_sales(), model.goal_members, model.goal_rows, model.calendar_start, model.calendar_end)


def run_brand_goal_progress_by_month(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return reports.brand_goal_progress_by_month(model.fact_exact(), model.goal_members)


def run_customer_recency(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return reports.customer_recency(model.typed_sales(), model.calendar_start, model.calendar_end)


def run_allocation_rounding_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.allocation_rounding_gap(_model(spark, folder).goal_allocation())


def run_b2b_share_by_brand_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.b2b_share_by_brand_year(_model(spark, folder).typed_sales())


def run_returns_by_brand_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.returns_by_brand_year(_model(spark, folder).typed_sales())


def run_new_customers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return reports.new_customers_by_year(model.typed_sales(), model.calendar_start, model.calendar_end)


def run_customer_locations(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return reports.customer_locations(model.dim_customer(), model.dim_address())


def run_sales_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return reports.sales_by_state_year(model.fact_exact(), model.dim_customer(), model.dim_address())


def run_goal_allocation_by_state(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return reports.goal_allocation_by_state(
        model.goal_allocation(), model.dim_customer(), model.dim_address(), model.dim_brand()
    )


def run_monthly_brand_sales(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return reports.monthly_brand_sales(model.fact_exact(), model.dim_brand(), model.dim_material(), model.dim_customer())


def run_weekday_weekend_sales(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return reports.weekday_weekend_sales(model.fact_exact(), model.dim_calendar())


def run_material_type_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return reports.material_type_sales_by_year(model.fact_exact(), model.dim_material())


# -- places, goals and forecasts ----------------------------------------------


def run_customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return places.customer_address_history(model.typed_sales(), model.calendar_start, model.calendar_end)


def run_sales_location_backfill(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return places.sales_location_backfill(model.typed_sales(), model.lookup, model.calendar_start, model.calendar_end)


def run_goal_match_repair(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return goal_matching.goal_match_repair(model.typed_sales(), model.goal_members, model.calendar_start, model.calendar_end)


def run_customer_quarter_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.customer_quarter_forecast(_model(spark, folder).typed_sales())


# -- approximate -------------------------------------------------------------


def run_approx_active_customers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_active_customers_by_year(_model(spark, folder).customer_days())


def run_approx_active_customers_by_brand_month(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return approx.approx_active_customers_by_brand_month(model.fact_exact(), model.dim_brand(), model.dim_customer())


def run_approx_customer_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_customer_amount_quantiles(_model(spark, folder).typed_sales())


# -- landing folder and staging ----------------------------------------------


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).inputs.landing


def run_landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return landing_source.landing_manifest(_landing(spark, folder))


def run_xlsx_ingest(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    decoded = staging.decode_and_store(model.inputs.landing, model.store)
    model.store.overwrite(workbook.unreadable_files(decoded), staging.QUARANTINE_TABLE)
    return workbook.staged_rows(decoded)


def run_goals_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return landing_source.goals_csv_rows(_landing(spark, folder))


def run_landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    decoded = staging.decode_and_store(model.inputs.landing, model.store)
    return landing_source.landing_quarantine(model.inputs.landing, decoded)


def run_stage_inputs(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    return staging.stage_inputs(model.inputs.landing, model.store)


# -- incremental loads -------------------------------------------------------


def run_fact_sales_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.load_fact_in_two_batches(_first_load(spark, folder))


def run_postal_lookup_cache_upsert(spark: SparkSession, folder: str) -> DataFrame:
    model = _first_load(spark, folder)
    return incremental.load_cache_in_two_batches(model.store, model.inputs.responses)


def run_incremental_workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    model = _first_load(spark, folder)
    return incremental.stage_in_two_runs(model.store, model.inputs.landing)


def run_brand_month_postings(spark: SparkSession, folder: str) -> DataFrame:
    model = _first_load(spark, folder)
    ledger.post_months(model.store, model.typed_sales(), model.calendar_start, model.calendar_end)
    return ledger.posted_ledger(model.store)


# -- lookup service and the model from the landing folder ---------------------


def run_postal_lookup_refresh(spark: SparkSession, folder: str) -> DataFrame:
    model = _first_load(spark, folder)
    service = answers_from(read_parquet_table(spark, folder, "postal_service"))
    return postal_refresh.refresh_lookup(model.store, model.inputs.sales, model.inputs.responses, service)


def run_landing_model_build(spark: SparkSession, folder: str) -> DataFrame:
    model = _first_load(spark, folder)
    service = answers_from(read_parquet_table(spark, folder, "postal_service"))
    return landing_model.build_from_landing(model.store, model.inputs.landing, service)
