"""Joins against sides whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may hold and still be broadcast to every executor (a few
# tens of megabytes for the postal lookup).  Beyond it the join shuffles both
# sides and adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 500_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    row_limit: int = BROADCAST_ROW_LIMIT,
    known_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it is proven small.

    The check counts ``small`` unless the caller already knows its row count;
    callers pass a side that is cheap to count (a stored table or a small
    input).  A side computed in the same plan should use ``join_measured``
    instead, so it is not computed twice.
    """
    rows = small.count() if known_rows is None else known_rows
    if rows <= row_limit:
        small = F.broadcast(small)
    return big.join(small, on, how)


def join_measured(
    big: DataFrame, aggregate: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join to an aggregate computed in the same plan.

    No hint is given: adaptive execution measures the aggregate's shuffle
    output at run time and broadcasts it only if it is below
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise both sides are
    shuffled on the key.
    """
    return big.join(aggregate, on, how)
