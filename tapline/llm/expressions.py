"""Column expressions that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: What separates words.
SPACES = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The words of a text as an array: runs of characters other than spaces, tabs and line breaks."""
    return F.array_remove(F.split(F.translate(text, SPACES[1:], " " * (len(SPACES) - 1)), " "), "")


def count_characters(text: Column, characters: str) -> Column:
    """How often any of the characters occurs."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
