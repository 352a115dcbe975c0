"""Typing and cleaning of the staged sales and goals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions import normalize_postal_key, parse_packaging, parse_sale_date
from tapline.functions.dates import recover_date
from tapline.functions.numbers import DECIMAL_NUMBER
from tapline.functions.times import utc_date
from tapline.sources.tables import SALES_COLUMNS


class GoalConflictError(ValueError):
    """Two goal rows give one brand and year different goals."""


def _value_report(sales: DataFrame, column: str, parsed_name: str, parse) -> DataFrame:
    # Count per raw value first so the parse runs once per distinct spelling.
    counted = sales.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(column, parse(F.col(column)).alias(parsed_name), "rows")


def sale_date_parsing(sales: DataFrame) -> DataFrame:
    """Each distinct raw sale-day text with its parsed date and row count."""
    return _value_report(sales, "doc_date", "sale_date", parse_sale_date)


def postal_key_normalization(sales: DataFrame) -> DataFrame:
    """Each distinct raw postal code with its 8-digit lookup key and row count."""
    return _value_report(sales, "postal_code", "postal_key", normalize_postal_key)


def packaging_cast(sales: DataFrame) -> DataFrame:
    """Each distinct raw packaging text with its integer unit count and row count."""
    return _value_report(sales, "material_packaging", "packaging_int", parse_packaging)


def dedupe_sales_rows(sales: DataFrame) -> DataFrame:
    """One row per workbook line (source_file, row_num).

    Lines staged twice are equal in every column, so any copy may stay.  Copies
    are rare, so rows are shuffled first: looking for copies before that would
    sort every input split, and spill it, to drop next to nothing.
    """
    line = ["source_file", "row_num"]
    return sales.repartition(*line).dropDuplicates(line).select(*SALES_COLUMNS)


def sale_date_recovery(sales: DataFrame, start: dt.date) -> DataFrame:
    """Sales whose day the model can't read, with the day their text most likely means.

    A day before ``start`` or after the sale was loaded can't be right and gives NULL.
    """
    unread = sales.filter(F.col("doc_date").isNotNull() & parse_sale_date(F.col("doc_date")).isNull())
    day = recover_date(F.col("doc_date"))
    possible = day.between(F.lit(start), utc_date(F.col("loaded_at")))
    return unread.select("source_file", "row_num", "doc_date", "amount", F.when(possible, day).alias("recovered_date"))


def typed_sales(sales: DataFrame) -> DataFrame:
    """Sales with the parsed day, integer packaging, year and postal key added."""
    sale_date = parse_sale_date(F.col("doc_date"))
    return sales.withColumns(
        {
            "sale_date": sale_date,
            "packaging_int": parse_packaging(F.col("material_packaging")),
            "year": F.year(sale_date),
            "postal_key": normalize_postal_key(F.col("postal_code")),
        }
    )


def _goal_checks(goals: DataFrame) -> DataFrame:
    goal_value = F.trim(F.col("goal"))
    year_value = F.trim(F.col("year"))
    return goals.withColumns(
        {
            "goal_ok": F.coalesce(goal_value.rlike(DECIMAL_NUMBER), F.lit(False)),
            "year_ok": F.coalesce(year_value.rlike(r"^[0-9]{4}\z"), F.lit(False)),
            "goal_number": F.when(goal_value.rlike(DECIMAL_NUMBER), goal_value.try_cast("decimal(38,10)")),
            "year_number": F.when(year_value.rlike(r"^[0-9]{4}\z"), year_value.cast("int")),
        }
    )


def goal_validation(goals: DataFrame) -> DataFrame:
    """Goal-file rows that are repeated, unparseable or in conflict.

    One row per distinct raw (brand_desc, goal, year) with a problem and how
    often it occurs.  An empty result means the goals can be used as they are.
    The goals file is small (one row per brand and year), so the per-brand-year
    window holds a handful of rows.
    """
    raw = _goal_checks(goals).groupBy("brand_desc", "goal", "year").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("goal_ok").alias("goal_ok"),
        F.first("year_ok").alias("year_ok"),
        F.first("goal_number").alias("goal_number"),
        F.first("year_number").alias("year_number"),
    )
    per_brand_year = Window.partitionBy("brand_desc", "year_number")
    valid = F.col("goal_ok") & F.col("year_ok")
    values = F.collect_set(F.when(valid, F.col("goal_number"))).over(per_brand_year)
    checked = raw.withColumn("distinct_goals", F.when(valid, F.size(values)).otherwise(F.lit(0)))
    problem = (
        F.when(~F.col("goal_ok"), F.lit("bad_goal"))
        .when(~F.col("year_ok"), F.lit("bad_year"))
        .when(F.col("distinct_goals") > 1, F.lit("conflicting_goal"))
        .when(F.col("copies") > 1, F.lit("repeated_row"))
    )
    return (
        checked.withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .select("brand_desc", "goal", "year", "problem", "copies")
    )


def typed_goals(goals: DataFrame) -> DataFrame:
    """Valid goal rows typed and made distinct: brand_desc, goal (exact), year."""
    checked = _goal_checks(goals).filter(F.col("goal_ok") & F.col("year_ok"))
    return checked.select(
        "brand_desc",
        F.col("goal_number").alias("goal_exact"),
        F.col("year_number").alias("year"),
    ).distinct()


def assert_no_goal_conflicts(goals: DataFrame) -> int:
    """Raise when one brand and year carry two different goals.

    Returns the number of goal members, so callers can size joins against
    the goals without another pass.
    """
    per_key = typed_goals(goals).groupBy("brand_desc", "year").agg(F.count(F.lit(1)).alias("goals"))
    summary = per_key.agg(F.count(F.lit(1)).alias("members"), F.count_if(F.col("goals") > 1).alias("conflicts")).first()
    if summary.conflicts:
        examples = per_key.filter("goals > 1").orderBy("brand_desc", "year").limit(5).collect()
        names = ", ".join(f"{r.brand_desc!r} {r.year}" for r in examples)
        raise GoalConflictError(f"{summary.conflicts} brand goals conflict, among them: {names}")
    return summary.members


def first_true(*conditions: tuple[Column, str]) -> Column:
    """The label of the first condition that holds, NULL when none does."""
    expr = None
    for cond, label in conditions:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
