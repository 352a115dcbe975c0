"""Data-quality reports and business reports over the sales model.

Each report aggregates before it joins: facts are first reduced to the grain
the report needs, so joins to growing dimensions (customers, postal keys) see
one row per member rather than one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.numbers import MONEY, exact_ratio, round_half_up
from tapline.functions.postal import normalize_postal_key
from tapline.functions.times import month_index, utc_date
from tapline.operators.dimensions import UNKNOWN, UNKNOWN_GOAL_KEY
from tapline.operators.enrichment import latest_responses
from tapline.operators.facts import reject_reason
from tapline.operators.joins import join_measured


def _money_sum(column: str = "amount"):
    return F.sum(F.col(column).cast(MONEY))


def _double_sum(column: str = "amount"):
    return _money_sum(column).cast("double")


# -- staging audits ----------------------------------------------------------


def load_audit_by_file(typed: DataFrame) -> DataFrame:
    """Per staged workbook: lines, distinct lines, unparsed dates, amount, arrival.

    Distinct lines are counted as bits: each 64 neighbouring row numbers share
    one number, so tasks hold and shuffle one row for them instead of 64.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("row_num", F.lit(64)).cast("int"))
    blocks = typed.groupBy("source_file", F.floor(F.col("row_num") / 64).alias("block")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_or(bit).alias("seen"),
        F.count(F.when(F.col("sale_date").isNull(), F.lit(1))).alias("bad_date_lines"),
        _money_sum().alias("amount"),
        F.min("loaded_at").alias("loaded_at"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    return blocks.groupBy("source_file").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.bit_count("seen")), F.lit(0)).cast("bigint").alias("distinct_lines"),
        F.sum("bad_date_lines").alias("bad_date_lines"),
        F.sum("amount").cast("double").alias("amount"),
        F.min("loaded_at").alias("loaded_at"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )


def late_sales_by_load_month(typed: DataFrame) -> DataFrame:
    """Per UTC load month: lines, late lines (more than a month old), future lines."""
    load_day = utc_date(F.col("loaded_at"))
    lag = month_index(load_day) - month_index(F.col("sale_date"))
    rows = typed.filter(F.col("sale_date").isNotNull()).select(
        F.date_format(load_day, "yyyy-MM").alias("load_month"), lag.alias("lag"), "amount"
    )
    late = F.col("lag") > 1
    return rows.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        F.count(F.when(F.col("lag") < 0, F.lit(1))).alias("future_lines"),
        F.coalesce(F.sum(F.when(late, F.col("amount").cast(MONEY))), F.lit(0)).cast("double").alias("late_amount"),
        F.max("lag").cast("int").alias("max_lag"),
    )


# -- postal keys -------------------------------------------------------------


def _sales_by_key(sales: DataFrame) -> DataFrame:
    keyed = sales.withColumn("postal_key", normalize_postal_key(F.col("postal_code")))
    return keyed.groupBy("postal_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        _double_sum().alias("amount"),
    )


def postal_keys_to_request(sales: DataFrame, responses: DataFrame) -> DataFrame:
    """Keys used in sales whose latest lookup is missing, failed or not HTTP 200."""
    used = _sales_by_key(sales).filter(F.col("postal_key").isNotNull())
    latest = latest_responses(responses).withColumn("answered", F.lit(True))
    joined = used.join(latest, "postal_key", "left")
    needs = F.col("answered").isNull() | F.col("status").isNull() | (F.col("status") != 200)
    return joined.filter(needs).select(
        "postal_key",
        F.col("status").alias("last_status"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("lines").alias("rows"),
    )


def unresolved_postal_codes(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sales postal keys without city or state, why, and the sales they affect.

    ``lookup`` holds the requested keys; a key never requested is 'missing'.
    """
    per_key = _sales_by_key(sales)
    joined = per_key.join(lookup, "postal_key", "left")
    unresolved = F.col("postal_key").isNull() | F.col("city").isNull() | F.col("state").isNull()
    return joined.filter(unresolved).select(
        "postal_key",
        F.when(F.col("postal_key").isNull(), F.lit("no_key"))
        .otherwise(F.coalesce(F.col("lookup_status"), F.lit("missing")))
        .alias("lookup_status"),
        "lines",
        "customers",
        "amount",
    )


# -- attribute conflicts ---------------------------------------------------


def customer_multi_address(sales: DataFrame) -> DataFrame:
    """Customers recorded under two or more normalised postal keys."""
    keyed = sales.filter(F.col("customer_id").isNotNull()).withColumn(
        "postal_key", normalize_postal_key(F.col("postal_code"))
    )
    per_customer = keyed.groupBy("customer_id").agg(
        F.count_distinct("postal_key").alias("postal_keys"),
        F.min("postal_key").alias("first_key"),
        F.max("postal_key").alias("last_key"),
        F.count(F.lit(1)).alias("lines"),
        _double_sum().alias("amount"),
    )
    return per_customer.filter(F.col("postal_keys") >= 2)


def material_channel_conflicts(sales: DataFrame) -> DataFrame:
    """Materials sold both through the B2B channel and outside it."""
    flag = F.col("b2b_status")
    amount = F.col("amount").cast(MONEY)
    per_material = sales.filter(F.col("material_id").isNotNull()).groupBy("material_id").agg(
        F.count(F.when(flag, F.lit(1))).alias("b2b_lines"),
        F.count(F.when(~flag, F.lit(1))).alias("other_lines"),
        F.count(F.when(flag.isNull(), F.lit(1))).alias("unknown_lines"),
        F.coalesce(F.sum(F.when(flag, amount)), F.lit(0)).cast("double").alias("b2b_amount"),
        F.coalesce(F.sum(F.when(~flag, amount)), F.lit(0)).cast("double").alias("other_amount"),
    )
    return per_material.filter((F.col("b2b_lines") > 0) & (F.col("other_lines") > 0))


def brand_name_conflicts(sales: DataFrame) -> DataFrame:
    """Brand ids written with several names and names used by several ids.

    The windows run over distinct (id, name) pairs, a small table.
    """
    pairs = (
        sales.filter(F.col("brand_id").isNotNull() & F.col("brand_desc").isNotNull())
        .groupBy("brand_id", "brand_desc")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    counted = pairs.withColumns(
        {
            "names_for_id": F.count(F.lit(1)).over(Window.partitionBy("brand_id")),
            "ids_for_name": F.count(F.lit(1)).over(Window.partitionBy("brand_desc")),
        }
    )
    return counted.filter((F.col("names_for_id") > 1) | (F.col("ids_for_name") > 1)).select(
        "brand_id", "brand_desc", "names_for_id", "ids_for_name", "lines"
    )


# -- goals ---------------------------------------------------------------------


def unmatched_goal_sales(flat: DataFrame, goals: DataFrame) -> DataFrame:
    """Brand-years with sales but no goal, and goals without sales."""
    sold = (
        flat.filter(F.col("sale_date").isNotNull())
        .groupBy("brand_desc", "year")
        .agg(F.count(F.lit(1)).alias("lines"), _double_sum().alias("amount"))
        .withColumn("_sold", F.lit(True))
    )
    goal_side = goals.select(
        F.col("brand_desc").alias("_g_brand"), F.col("year").alias("_g_year"), "goal", F.lit(True).alias("_goal")
    )
    joined = sold.join(
        goal_side,
        (F.col("brand_desc") == F.col("_g_brand")) & (F.col("year") == F.col("_g_year")),
        "full_outer",
    )
    only_sales = F.col("_goal").isNull()
    return joined.filter(F.col("_sold").isNull() | F.col("_goal").isNull()).select(
        F.when(only_sales, F.col("brand_desc")).otherwise(F.col("_g_brand")).alias("brand_desc"),
        F.when(only_sales, F.col("year")).otherwise(F.col("_g_year")).alias("year"),
        F.when(only_sales, F.lit("sales_without_goal")).otherwise(F.lit("goal_without_sales")).alias("side"),
        F.when(only_sales, F.col("lines")).otherwise(F.lit(0)).cast("bigint").alias("lines"),
        F.when(only_sales, F.col("amount")).otherwise(F.lit(0.0)).alias("amount"),
        F.when(only_sales, F.lit(None)).otherwise(F.col("goal")).cast("double").alias("goal"),
    )


def goal_attainment(fact_exact: DataFrame, goals: DataFrame) -> DataFrame:
    """Per goal member: achieved amount and its ratio to the goal."""
    achieved = (
        fact_exact.filter(F.col("sk_goal") != UNKNOWN_GOAL_KEY)
        .groupBy("sk_goal")
        .agg(F.sum("amount").alias("achieved"))
    )
    joined = goals.join(achieved, "sk_goal", "left")
    amount = F.coalesce(F.col("achieved"), F.lit(0).cast(MONEY))
    return joined.select(
        "brand_desc",
        "year",
        F.col("goal").cast("double").alias("goal"),
        amount.cast("double").alias("amount"),
        round_half_up(exact_ratio(amount, F.col("goal_exact")), 4).alias("attainment"),
    )


def allocation_rounding_gap(allocation: DataFrame) -> DataFrame:
    """Per brand member and year: how far the rounded allocations fall from the goal."""
    allocated = F.col("allocated_goal").cast("decimal(20,2)")
    per_brand = allocation.groupBy("sk_brand", "year").agg(
        F.max("goal").alias("goal"),
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("allocated_goal").isNull(), F.lit(1))).alias("null_allocations"),
        F.coalesce(F.sum(allocated), F.lit(0).cast("decimal(30,2)")).alias("allocated_total"),
    )
    gap = F.col("goal").cast("decimal(24,6)") - F.col("allocated_total")
    return per_brand.select(
        "sk_brand",
        "year",
        "goal",
        "customers",
        "null_allocations",
        F.col("allocated_total").cast("double").alias("allocated_total"),
        round_half_up(gap, 2).alias("gap"),
    )


# -- sales breakdowns --------------------------------------------------------


def b2b_share_by_brand_year(flat: DataFrame) -> DataFrame:
    """B2B share of sales per brand id and year over rows with a parsed date."""
    amount = F.col("amount").cast(MONEY)
    per_brand = (
        flat.filter(F.col("brand_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("brand_id", "year")
        .agg(
            F.sum(amount).alias("amount"),
            F.coalesce(F.sum(F.when(F.coalesce(F.col("b2b_status"), F.lit(False)), amount)), F.lit(0)).alias("b2b"),
        )
    )
    share = F.when(F.col("amount") > 0, round_half_up(exact_ratio(F.col("b2b"), F.col("amount")), 4)).otherwise(
        F.lit(0.0)
    )
    return per_brand.select(
        "brand_id",
        "year",
        F.col("amount").cast("double").alias("amount"),
        F.col("b2b").cast("double").alias("b2b_amount"),
        share.alias("b2b_share"),
    )


def returns_by_brand_year(flat: DataFrame) -> DataFrame:
    """Returns (negative lines) against sales per brand id and year."""
    amount = F.col("amount").cast(MONEY)
    zero = F.lit(0).cast(MONEY)
    per_brand = (
        flat.filter(F.col("brand_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("brand_id", "year")
        .agg(
            F.coalesce(F.sum(F.when(amount > 0, amount)), zero).alias("sales"),
            F.coalesce(-F.sum(F.when(amount < 0, amount)), zero).alias("returns"),
            F.count(F.when(amount < 0, F.lit(1))).alias("return_lines"),
        )
    )
    return per_brand.select(
        "brand_id",
        "year",
        F.col("sales").cast("double").alias("sales_amount"),
        F.col("returns").cast("double").alias("returns_amount"),
        "return_lines",
        round_half_up(exact_ratio(F.col("returns"), F.col("sales")), 4).alias("return_rate"),
    )


def new_customers_by_year(flat: DataFrame, start, end) -> DataFrame:
    """Per year: customers buying for the first time, active and returning."""
    years = (
        flat.filter(
            F.col("customer_id").isNotNull()
            & (F.col("sale_date") >= F.lit(start))
            & (F.col("sale_date") <= F.lit(end))
        )
        .select("customer_id", "year")
        .distinct()
    )
    first = years.withColumn("first_year", F.min("year").over(Window.partitionBy("customer_id")))
    per_year = first.groupBy("year").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(F.col("year") == F.col("first_year"), F.lit(1))).alias("new_customers"),
    )
    return per_year.withColumn(
        "returning_customers", F.col("active_customers") - F.col("new_customers")
    )


def sales_reconciliation(flat: DataFrame, start, end) -> DataFrame:
    """Rows and amounts of the flat sales by outcome: loaded, each reject reason, total."""
    outcome = F.coalesce(reject_reason(start, end), F.lit("loaded"))
    per_outcome = flat.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"), _money_sum().alias("amount")
    )
    total = per_outcome.agg(
        F.lit("total").alias("outcome"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.sum("amount").alias("amount"),
    )
    both = per_outcome.unionByName(total)
    return both.select("outcome", "rows", F.col("amount").cast("double").alias("amount"))


# -- star-schema reports -----------------------------------------------------


def _with_state(per_customer: DataFrame, dim_customer: DataFrame, dim_address: DataFrame) -> DataFrame:
    # Customer member -> zip_code (NULL as 'N/A') -> address member's state.
    customers = dim_customer.select(
        "sk_customer", "customer_id", F.coalesce(F.col("zip_code"), F.lit(UNKNOWN)).alias("_zip")
    )
    addresses = dim_address.select(F.col("zip_code").alias("_zip"), "state")
    located = per_customer.join(customers, "sk_customer", "inner")
    return located.join(addresses, "_zip", "inner")


def customer_locations(dim_customer: DataFrame, dim_address: DataFrame) -> DataFrame:
    """Each customer member with the city and state of its address member."""
    addresses = dim_address.select(F.col("zip_code").alias("_zip"), "city", "state", "sk_address")
    customers = dim_customer.withColumn("_zip", F.coalesce(F.col("zip_code"), F.lit(UNKNOWN)))
    return customers.join(addresses, "_zip", "inner").select(
        "customer_id", "zip_code", "sk_customer", "city", "state", "sk_address"
    )


def sales_by_state_year(fact_exact: DataFrame, dim_customer: DataFrame, dim_address: DataFrame) -> DataFrame:
    """Amount, customers and fact rows per state and year via the address arm."""
    per_customer = fact_exact.groupBy("sk_customer", F.year("date").alias("year")).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("fact_rows")
    )
    located = _with_state(per_customer, dim_customer, dim_address)
    return located.groupBy("state", "year").agg(
        F.sum("amount").cast("double").alias("amount"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("fact_rows").cast("bigint").alias("fact_rows"),
    )


def goal_allocation_by_state(
    allocation: DataFrame, dim_customer: DataFrame, dim_address: DataFrame, dim_brand: DataFrame
) -> DataFrame:
    """Customer goal allocations rolled up to state, brand and year."""
    located = _with_state(allocation, dim_customer, dim_address)
    branded = join_measured(located, dim_brand.select("sk_brand", "brand_id", "brand_desc"), "sk_brand", "inner")
    return branded.groupBy("state", "brand_id", "brand_desc", "year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("customer_amount").cast("decimal(20,2)")).cast("double").alias("customer_amount"),
        F.sum(F.col("allocated_goal").cast("decimal(20,2)")).cast("double").alias("allocated_goal"),
    )


def monthly_brand_sales(
    fact_exact: DataFrame, dim_brand: DataFrame, dim_material: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Sales, B2B sales and distinct customers per brand member and month."""
    channel = dim_material.select("sk_material", F.coalesce(F.col("b2b_status"), F.lit(False)).alias("_b2b"))
    with_channel = join_measured(fact_exact, channel, "sk_material", "inner")
    per_customer = with_channel.groupBy(
        "sk_brand", F.date_format("date", "yyyy-MM").alias("year_month"), "sk_customer"
    ).agg(
        F.sum("amount").alias("amount"),
        F.sum(F.when(F.col("_b2b"), F.col("amount"))).alias("b2b_amount"),
    )
    customers = dim_customer.select("sk_customer", "customer_id")
    named = per_customer.join(customers, "sk_customer", "inner")
    branded = join_measured(named, dim_brand.select("sk_brand", "brand_id", "brand_desc"), "sk_brand", "inner")
    return branded.groupBy("brand_id", "brand_desc", "year_month").agg(
        F.sum("amount").cast("double").alias("amount"),
        F.coalesce(F.sum("b2b_amount"), F.lit(0)).cast("double").alias("b2b_amount"),
        F.count_distinct("customer_id").alias("customers"),
    )


def weekday_weekend_sales(fact_exact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales on weekends against weekdays per year, through the calendar."""
    days = calendar.select("date", "year", "weekend")
    per_day = fact_exact.groupBy("date").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("fact_rows"))
    joined = join_measured(per_day, days, "date", "inner")
    return joined.groupBy("year", "weekend").agg(
        F.sum("amount").cast("double").alias("amount"),
        F.count(F.lit(1)).alias("sale_days"),
        F.sum("fact_rows").cast("bigint").alias("fact_rows"),
    )


def material_type_sales_by_year(fact_exact: DataFrame, dim_material: DataFrame) -> DataFrame:
    """Sales per material type and year with the type's share of the year."""
    per_material = fact_exact.groupBy("sk_material", F.year("date").alias("year")).agg(
        F.sum("amount").alias("amount")
    )
    typed = join_measured(per_material, dim_material.select("sk_material", "material_type"), "sk_material", "inner")
    per_type = typed.groupBy("material_type", "year").agg(F.sum("amount").alias("amount"))
    year_total = F.sum("amount").over(Window.partitionBy("year"))
    return per_type.select(
        "material_type",
        "year",
        F.col("amount").cast("double").alias("amount"),
        round_half_up(exact_ratio(F.col("amount"), year_total), 4).alias("share"),
    )


def referential_integrity_report(
    fact: DataFrame,
    allocation: DataFrame,
    dims: dict[str, DataFrame],
) -> DataFrame:
    """Orphan and ambiguous foreign keys of the fact tables.

    ``dims`` maps a key column (``sk_customer``, ``sk_brand``, ``sk_material``,
    ``sk_goal``, ``date``) to the dimension holding it.  Fact keys are counted
    per value first, so each check joins two aggregates.
    """
    checks = [
        ("fact_sales", fact, "sk_customer"),
        ("fact_sales", fact, "sk_brand"),
        ("fact_sales", fact, "date"),
        ("fact_sales", fact, "sk_material"),
        ("fact_sales", fact, "sk_goal"),
        ("fact_sales_goal", allocation, "sk_customer"),
        ("fact_sales_goal", allocation, "sk_brand"),
    ]
    parts = []
    for table, rows, key in checks:
        used = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
        members = dims[key].groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_members"))
        joined = used.join(members, "_key", "left")
        parts.append(
            joined.agg(
                F.lit(table).alias("fact_table"),
                F.lit(key).alias("key_column"),
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("_members").isNull(), F.col("_rows"))), F.lit(0))
                .cast("bigint")
                .alias("orphan_rows"),
                F.coalesce(F.sum(F.when(F.col("_members") > 1, F.col("_rows"))), F.lit(0))
                .cast("bigint")
                .alias("ambiguous_rows"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def brand_goal_progress_by_month(fact_exact: DataFrame, goals: DataFrame) -> DataFrame:
    """Per goal member and month of its year: sales, running total and share of the goal.

    Months without sales are listed with 0 so the running total reads as a
    curve.  The running total is a window over one goal member's twelve
    months.
    """
    months = goals.select(
        "sk_goal", "brand_desc", "year", "goal", "goal_exact",
        F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"),
    )
    sold = (
        fact_exact.filter(F.col("sk_goal") != UNKNOWN_GOAL_KEY)
        .groupBy("sk_goal", F.month("date").alias("month"))
        .agg(F.sum("amount").alias("month_amount"))
    )
    joined = months.join(sold, ["sk_goal", "month"], "left")
    amount = F.coalesce(F.col("month_amount"), F.lit(0).cast(MONEY))
    running = F.sum(amount).over(
        Window.partitionBy("sk_goal").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        "brand_desc",
        "year",
        "month",
        amount.cast("double").alias("amount"),
        running.cast("double").alias("cumulative_amount"),
        F.col("goal").cast("double").alias("goal"),
        round_half_up(exact_ratio(running, F.col("goal_exact")), 4).alias("cumulative_attainment"),
    )


# Recency bands, in whole calendar months since the last purchase.
ACTIVE_WITHIN_MONTHS = 2
LAPSING_WITHIN_MONTHS = 5


def customer_recency(typed: DataFrame, start, end) -> DataFrame:
    """Per customer: last purchase, months since it and a recency band.

    Months are counted back from the latest sale day in the data (within the
    calendar), so the report does not depend on the day it runs.  Bands:
    'active' up to 2 months, 'lapsing' 3 to 5, 'lapsed' 6 or more.  The
    latest day is one scalar computed first.
    """
    dated = typed.filter(
        F.col("customer_id").isNotNull() & (F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") <= F.lit(end))
    )
    latest_day = dated.agg(F.max("sale_date")).first()[0]
    per_customer = dated.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("lines"),
        _double_sum().alias("amount"),
    )
    months = (month_index(F.lit(latest_day)) - month_index(F.col("last_purchase"))).cast("int")
    band = (
        F.when(months <= ACTIVE_WITHIN_MONTHS, F.lit("active"))
        .when(months <= LAPSING_WITHIN_MONTHS, F.lit("lapsing"))
        .otherwise(F.lit("lapsed"))
    )
    return per_customer.select(
        "customer_id",
        "last_purchase",
        months.alias("months_since"),
        band.alias("recency"),
        "lines",
        "amount",
    )
