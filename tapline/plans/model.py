"""One run of the sales model over a set of staged inputs.

``SalesModel`` wires the jobs together and decides what is stored: the postal
lookup is written before the flat table is built (each key is resolved once
per run), and the refined build writes every table and reads it back so later
stages start from stored rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators import analytics, cleaning, dimensions, enrichment, facts
from tapline.sources.store import TableStore
from tapline.sources.tables import Inputs

FLAT_TABLE = "com.sales_flat"
LOOKUP_TABLE = "com.postal_lookup"

# Declared types of the fact tables, created empty when absent.
FACT_TABLE_DDL = {
    "ref.fact_sales": (
        "sk_customer bigint, sk_brand bigint, date date, sk_material bigint, sk_goal bigint, amount double"
    ),
    "ref.fact_sales_agg": (
        "customer_id bigint, last_purchase date, avg_amount_3m double, avg_amount_6m double, "
        "b2b_share_3m double, b2b_share_6m double"
    ),
    "ref.fact_sales_goal": (
        "sk_customer bigint, sk_brand bigint, year int, customer_amount double, brand_amount double, "
        "share double, goal double, allocated_goal double"
    ),
}


# Version of the stored table layout; a new layout starts in a new namespace
# instead of reading tables (and batch records) written by an older one.
STORE_LAYOUT = "v1"


def namespace_for(folder: str) -> str:
    """Store namespace of an input folder: its name, a digest of its path, the layout."""
    clean = folder.rstrip("/")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:8]
    return f"{clean.rsplit('/', 1)[-1] or 'model'}-{digest}-{STORE_LAYOUT}"


class SalesModel:
    """The model's tables for one set of inputs, computed lazily."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs,
        store: TableStore,
        calendar_start: dt.date = dimensions.CALENDAR_START,
        calendar_end: dt.date = dimensions.CALENDAR_END,
    ):
        self.spark = spark
        self.inputs = inputs
        self.store = store
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "SalesModel":
        """A model over ``<folder>/<table>.parquet`` inputs, stored in the session warehouse."""
        return cls(spark, Inputs.from_folder(spark, folder), TableStore.for_session(spark, namespace_for(folder)), **kwargs)

    # -- goals -----------------------------------------------------------
    @cached_property
    def goal_rows(self) -> int:
        """Number of goal members; raises if the goals conflict."""
        return cleaning.assert_no_goal_conflicts(self.inputs.goals)

    @cached_property
    def goal_members(self) -> DataFrame:
        """Known goal members; raises first if the goals conflict."""
        self.goal_rows
        return dimensions.goal_members(self.inputs.goals)

    def dim_goal(self) -> DataFrame:
        self.goal_rows
        return dimensions.dim_goal(self.inputs.goals)

    # -- postal lookup ---------------------------------------------------
    @cached_property
    def lookup(self) -> DataFrame:
        """Every requested postal key resolved from its latest reply, stored before any join uses it."""
        return self.store.overwrite(enrichment.resolved_replies(self.inputs.responses), LOOKUP_TABLE)

    def postal_enrichment(self) -> DataFrame:
        """The resolved lookup for the postal keys the sales use, 'missing' when never requested."""
        return enrichment.postal_enrichment(self.inputs.sales, self.lookup)

    # -- flat sales --------------------------------------------------------
    def typed_sales(self) -> DataFrame:
        """Sales with parsed day, packaging, year and postal key; needs no goals."""
        return cleaning.typed_sales(self.inputs.sales)

    @cached_property
    def flat(self) -> DataFrame:
        """The flat sales table, as a plan over the inputs and the stored lookup."""
        return enrichment.flat_sales(self.typed_sales(), self.goal_members, self.lookup, self.goal_rows)

    # -- dimensions and facts -------------------------------------------
    def dim_calendar(self) -> DataFrame:
        return dimensions.dim_calendar(self.spark, self.calendar_start, self.calendar_end)

    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.inputs.sales)

    def dim_address(self) -> DataFrame:
        keys = self.typed_sales().select("postal_key").distinct()
        return dimensions.dim_address(enrichment.attach_places(keys, self.lookup))

    def dim_material(self) -> DataFrame:
        return dimensions.dim_material(self.inputs.sales)

    def dim_brand(self) -> DataFrame:
        return dimensions.dim_brand(self.inputs.sales)

    def fact_input(self) -> DataFrame:
        """Typed sales with their goal: all the fact needs from the flat table.

        The postal lookup holds one row per key, so leaving its join out
        changes no fact row; it saves the lookup and a join per fact build.
        """
        return enrichment.attach_goals(self.typed_sales(), self.goal_members, self.goal_rows)

    def customer_days(self) -> DataFrame:
        """The customer member and day of each row that the fact counts, without summing the fact."""
        counted = self.typed_sales().filter(facts.reject_reason(self.calendar_start, self.calendar_end).isNull())
        return counted.select(dimensions.customer_key().alias("sk_customer"), F.col("sale_date").alias("date"))

    def fact_exact(self) -> DataFrame:
        return facts.fact_sales_exact(self.fact_input(), self.calendar_start, self.calendar_end)

    def fact_sales(self) -> DataFrame:
        return facts.fact_sales(self.fact_input(), self.calendar_start, self.calendar_end)

    def fact_sales_rejects(self) -> DataFrame:
        return facts.fact_sales_rejects(self.typed_sales(), self.calendar_start, self.calendar_end)

    def customer_trailing_metrics(self) -> DataFrame:
        return analytics.customer_trailing_metrics(self.typed_sales())

    def goal_allocation(self) -> DataFrame:
        return analytics.goal_allocation(self.fact_exact(), self.goal_members, self.goal_rows)

    # -- writes ----------------------------------------------------------
    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Replace ``table`` with ``df`` and return the stored rows."""
        if table in FACT_TABLE_DDL:
            self.store.create_if_absent(table, FACT_TABLE_DDL[table])
        return self.store.overwrite(df, table)

    def write_dimension(self, df: DataFrame, table: str, key: str) -> DataFrame:
        stored = self.store.overwrite(df, table)
        dimensions.assert_unique_keys(stored.select(key), key)
        return stored
