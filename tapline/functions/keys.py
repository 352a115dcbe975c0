"""Stable surrogate keys.

A member's key is 60 bits of an MD5 over its attributes, so it depends only on
the member: reruns, other partitionings and incremental loads give the same
key, and a fact row can compute its keys without joining the dimensions.  Each
attribute is written with its length and NULL gets its own marker, so
``(NULL, 'a')`` and ``('a', NULL)`` differ.  The result is non-negative, which
leaves -1 free for the unknown member.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _encode(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def surrogate_key(*attributes: Column) -> Column:
    """Non-negative bigint key of a member, from its attribute values.

    A key is never NULL, but ``conv`` may be for all Spark knows, and an inner
    join on such a key first filters NULLs, which hashes every row once more.
    The default value, which no row gets, tells Spark that there are none.
    """
    encoded = F.concat_ws("|", *[_encode(a) for a in attributes])
    return F.coalesce(F.conv(F.substring(F.md5(encoded), 1, 15), 16, 10).cast("bigint"), F.lit(0).cast("bigint"))
