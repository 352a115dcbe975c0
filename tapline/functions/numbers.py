"""Numeric parsing and exact rounding.

Money is summed as decimals so totals do not depend on the order Spark adds
rows in.  Ratios are divided as decimals with a wide scale and rounded half
away from zero (``ROUND`` on a decimal), so a tie such as 1.005 always rounds
to 1.01, which rounding a double cannot promise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign and ASCII digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits, optional fraction.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Working type for exact sums of money and for goal values.
MONEY = "decimal(28,2)"
GOAL = "decimal(24,6)"


def parse_packaging(text: Column) -> Column:
    """Units per pack: a trimmed whole number within 32 bits, else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(WHOLE_NUMBER), trimmed.try_cast("int"))


def parse_goal_number(text: Column) -> Column:
    """Exact decimal value of a goal text, NULL when it is not a decimal number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("decimal(38,10)"))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a wide-scale decimal, NULL when dividing by 0."""
    num = numerator.cast("decimal(24,6)")
    den = denominator.cast("decimal(24,6)")
    return F.when(den != 0, num / den)


def mean_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator with at least 18 places, for ratios that are averaged; both below 10^18."""
    return F.when(denominator != 0, numerator.cast("decimal(20,2)") / denominator.cast("decimal(20,2)"))


def round_mean(ratios: Column, places: int) -> Column:
    """The mean of ratios, rounded half away from zero.

    Thirds end after 18 places, so a mean that is a tie falls just short of it;
    rounding to 15 places first restores the tie.
    """
    return round_half_up(F.round(F.avg(ratios), 15), places)


def round_half_up(value: Column, places: int) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    return F.round(value, places).cast("double")


def to_double(value: Column) -> Column:
    return value.cast("double")
