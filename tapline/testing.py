"""Helpers to compare a Spark result with a DuckDB statement over the same inputs."""

from __future__ import annotations

import datetime as dt
import decimal
import math

INPUT_TABLES = ("sales_rows", "brand_goals", "postal_responses", "postal_service", "landing_files")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the input tables of ``folder`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _normal(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), str(v) if v is not None else "") for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, ignore: tuple[int, ...] = ()) -> str | None:
    """None when both row multisets match (floats within ``rel``), else a message."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"

    def norm(rows):
        out = []
        for row in rows:
            vals = [_normal(v) for i, v in enumerate(row) if i not in ignore]
            out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in vals) + tuple(vals))
        return sorted(out, key=_sort_key)

    width = len(left[0]) - len(ignore) if left else 0
    for a, b in zip(norm(left), norm(right)):
        a_vals, b_vals = a[width:], b[width:]
        if not all(_close(x, y, rel) for x, y in zip(a_vals, b_vals)):
            return f"first difference: {a_vals} vs {b_vals}"
    return None
