"""The whole sales model from a landing folder: staging, postal lookup, dimensions and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.operators.facts import described_fact
from tapline.plans.model import SalesModel
from tapline.plans.postal_refresh import known_replies, refresh_replies
from tapline.plans.refined import build_refined_model
from tapline.plans.staging import GOALS_TABLE, SALES_TABLE, stage_inputs
from tapline.sources.lookup_service import Service
from tapline.sources.store import TableStore
from tapline.sources.tables import RESPONSES_SCHEMA, SALES_COLUMNS, Inputs


def staged_sales(store: TableStore, landing: DataFrame) -> DataFrame:
    """The staged workbook lines in the columns of the model's sales input."""
    files = landing.select(F.col("path").alias("source_path"), F.col("modification_time").alias("loaded_at"))
    staged = store.read(SALES_TABLE).join(files, "source_path", "left")
    return staged.withColumnRenamed("source_path", "source_file").select(*SALES_COLUMNS)


def build_from_landing(store: TableStore, landing: DataFrame, service: Service) -> DataFrame:
    """Stage the landing files, build every model table from what was staged, and return the fact in words.

    The staging tables are written first and read back.  Unreadable workbooks
    go to the quarantine table.  The lookup service is asked once for each
    postal key that has no answer in the store.  Conflicting goals stop the
    build before any model table is written.  A rerun leaves the same tables.
    """
    stage_inputs(landing, store)
    sales = staged_sales(store, landing)
    none = landing.sparkSession.createDataFrame([], RESPONSES_SCHEMA)
    model = SalesModel(landing.sparkSession, Inputs(sales, store.read(GOALS_TABLE), none, landing), store)
    model.goal_rows  # conflicting goals stop here, before any request
    refresh_replies(store, sales, none, service)
    model.inputs = Inputs(sales, store.read(GOALS_TABLE), known_replies(store, none), landing)
    build_refined_model(model)
    dimensions = {name: store.read(f"ref.dim_{name}") for name in ("customer", "address", "brand", "material", "goal")}
    return described_fact(store.read("ref.fact_sales"), **dimensions)
