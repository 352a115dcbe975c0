"""Postal-code normalisation and lookup-reply decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields read from a lookup reply: city, state and the unknown-code marker.
REPLY_SCHEMA = "localidade string, uf string, erro string"


def normalize_postal_key(code: Column) -> Column:
    """The 8-digit lookup key of a raw postal code.

    Keeps the ASCII digits in order; eight digits are the key, seven get the
    leading zero a numeric cell lost, any other count (or NULL) gives NULL.
    """
    digits = F.regexp_replace(code, "[^0-9]", "")
    return (
        F.when(F.length(digits) == 8, digits)
        .when(F.length(digits) == 7, F.concat(F.lit("0"), digits))
    )


def reply_status(status: Column, body: Column) -> Column:
    """Classify one lookup reply: ok, not_found, bad_body, http_error or failed."""
    is_object = F.json_object_keys(body).isNotNull()
    erro = F.from_json(body, REPLY_SCHEMA).getField("erro")
    return (
        F.when(status.isNull(), F.lit("failed"))
        .when(status != 200, F.lit("http_error"))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit("bad_body"))
        .when(F.coalesce(F.lower(erro) == "true", F.lit(False)), F.lit("not_found"))
        .otherwise(F.lit("ok"))
    )


def reply_field(body: Column, field: str) -> Column:
    """A string member of a reply body, escapes resolved, NULL when absent."""
    return F.from_json(body, REPLY_SCHEMA).getField(field)
