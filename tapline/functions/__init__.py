"""Column expressions shared by the jobs: parsing, normalising, keys, rounding."""

from tapline.functions.dates import parse_sale_date
from tapline.functions.keys import surrogate_key
from tapline.functions.numbers import (
    exact_ratio,
    parse_goal_number,
    parse_packaging,
    round_half_up,
    to_double,
)
from tapline.functions.postal import normalize_postal_key

__all__ = [
    "exact_ratio",
    "normalize_postal_key",
    "parse_goal_number",
    "parse_packaging",
    "parse_sale_date",
    "round_half_up",
    "surrogate_key",
    "to_double",
]
