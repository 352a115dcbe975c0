"""Staging: landing files to the sales and goals staging tables.

Workbooks are decoded once per run into a stored table (data rows plus one
marker row per file); the staged sales and the quarantine list are both read
from it, so a workbook is never decoded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.sources import landing as landing_source
from tapline.sources import workbook
from tapline.sources.store import TableStore

DECODED_TABLE = "stg.decoded_workbooks"
SALES_TABLE = "stg.sales"
GOALS_TABLE = "stg.goals"
QUARANTINE_TABLE = "stg.quarantine"


def decode_and_store(landing: DataFrame, store: TableStore) -> DataFrame:
    """Decode every workbook once and store the result (rows and file markers)."""
    return store.overwrite(workbook.decode_workbooks(landing), DECODED_TABLE)


def stage_inputs(landing: DataFrame, store: TableStore) -> DataFrame:
    """Write stg.sales and stg.goals (replacing them) and the quarantine list.

    Returns one row per staged table: rows written and distinct source files
    that contributed at least one row.
    """
    decoded = decode_and_store(landing, store)
    sales = store.overwrite(workbook.staged_rows(decoded), SALES_TABLE)
    store.overwrite(landing_source.landing_quarantine(landing, decoded), QUARANTINE_TABLE)
    goals = landing_source.goals_csv_rows(landing, keep_source=True)
    store.overwrite(goals.drop("_source"), GOALS_TABLE)
    summary = sales.agg(
        F.lit(SALES_TABLE).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_path").alias("files"),
    ).unionByName(
        goals.agg(
            F.lit(GOALS_TABLE).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("_source").alias("files"),
        )
    )
    return summary
