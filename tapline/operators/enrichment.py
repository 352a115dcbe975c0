"""Goal and address enrichment of the typed sales: the flat sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.postal import normalize_postal_key, reply_field, reply_status
from tapline.operators.joins import join_small
from tapline.sources.tables import SALES_COLUMNS

# Column carrying the matched goal member's key from the goal join.
GOAL_KEY_CARRIED = "_sk_goal"

FLAT_COLUMNS = SALES_COLUMNS + [
    "sale_date",
    "packaging_int",
    "year",
    "goal",
    "postal_key",
    "city",
    "state",
]


def latest_responses(responses: DataFrame) -> DataFrame:
    """Each requested key's latest reply (greatest requested_at) and attempt count.

    ``max_by`` is an ordinary aggregate, so replies are combined map-side before
    the shuffle; rows equal in key and time are copies, so ties do not matter.
    """
    reply = F.struct("requested_at", "status", "body")
    return responses.groupBy("postal_key").agg(
        F.max_by(reply, F.col("requested_at")).alias("latest"),
        F.count_distinct("requested_at").alias("attempts"),
    ).select(
        "postal_key",
        F.col("latest.requested_at").alias("requested_at"),
        F.col("latest.status").alias("status"),
        F.col("latest.body").alias("body"),
        "attempts",
    )


def decode_replies(replies: DataFrame) -> DataFrame:
    """Add lookup_status, city and state to rows holding a status and a body."""
    status = reply_status(F.col("status"), F.col("body"))
    ok = status == "ok"
    return replies.withColumns(
        {
            "lookup_status": status,
            "city": F.when(ok, reply_field(F.col("body"), "localidade")),
            "state": F.when(ok, reply_field(F.col("body"), "uf")),
        }
    )


def sales_postal_keys(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL lookup keys used by the sales."""
    keys = sales.select(normalize_postal_key(F.col("postal_code")).alias("postal_key"))
    return keys.filter(F.col("postal_key").isNotNull()).distinct()


def resolved_replies(responses: DataFrame) -> DataFrame:
    """City, state and lookup status of every requested key, from its latest reply.

    This is the stored lookup the sales are joined to: one row per requested
    key, each resolved once, so it never multiplies a sale.
    """
    decoded = decode_replies(latest_responses(responses))
    return decoded.select("postal_key", "city", "state", "lookup_status")


def postal_enrichment(sales: DataFrame, resolved: DataFrame) -> DataFrame:
    """City, state and lookup status for every distinct postal key of the sales.

    ``resolved`` is the stored lookup (``resolved_replies``); keys never
    requested are 'missing'.  Both sides hold one row per key, so the join is
    a plain join on the key with no skew.
    """
    joined = sales_postal_keys(sales).join(resolved, "postal_key", "left")
    return joined.select(
        "postal_key",
        "city",
        "state",
        F.coalesce(F.col("lookup_status"), F.lit("missing")).alias("lookup_status"),
    )


def attach_places(typed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the resolved city and state of each row's postal key.

    ``lookup`` holds one row per postal key, so no sale is dropped or
    multiplied.  It grows with the data, so it is broadcast only when its
    counted size allows; beyond that the join shuffles and adaptive execution
    splits hot keys such as the distributor's postal code.
    """
    places = lookup.select("postal_key", "city", "state")
    return join_small(typed, places, "postal_key", "left")


def attach_goals(sales: DataFrame, goal_members: DataFrame, goal_rows: int | None = None) -> DataFrame:
    """Add the goal of each row's brand name (exact) and sale year, NULL when none.

    The goal member's key rides along as ``_sk_goal`` so the fact need not
    hash it again; the flat table leaves it out.

    ``goal_members`` holds one row per (brand_desc, year) -- the goals file,
    which does not grow with the sales -- so the join never multiplies a sale.
    """
    goals = goal_members.select(
        F.col("brand_desc").alias("_goal_brand"),
        F.col("year").alias("_goal_year"),
        F.col("goal"),
        F.col("sk_goal").alias(GOAL_KEY_CARRIED),
    )
    on = (F.col("brand_desc") == F.col("_goal_brand")) & (F.col("year") == F.col("_goal_year"))
    return join_small(sales, goals, on, "left", known_rows=goal_rows).drop("_goal_brand", "_goal_year")


def enriched_sales(
    typed: DataFrame, goal_members: DataFrame, lookup: DataFrame, goal_rows: int | None = None
) -> DataFrame:
    """Typed sales with city, state, the brand-year goal and its member's key, which the fact needs."""
    return attach_goals(attach_places(typed, lookup), goal_members, goal_rows)


def flat_sales(
    typed: DataFrame, goal_members: DataFrame, lookup: DataFrame, goal_rows: int | None = None
) -> DataFrame:
    """The flat sales table: typed sales with the brand-year goal, city and state."""
    return enriched_sales(typed, goal_members, lookup, goal_rows).select(*FLAT_COLUMNS)
