"""Allow and block decisions for URLs: rules first, then exact list membership without a join.

A cascade of Bloom filters answers whether a host is on a list.  The first
filter holds the listed hosts; the next holds the other hosts of the corpus that
the first takes for listed; the one after that the listed hosts that the second
takes for those, and so on until no mistake is left.  As the filters were made
with every host that can be asked about, the answer is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tapline.llm.scratch import Scratch

#: Bits for each key of a level, and probes into them: about one mistake in 120 keys.
BITS_PER_KEY, PROBES = 10, 7
#: Filters up to this many bytes are sent to the tasks whole; larger lists are split by key.
MOST_BYTES = 64 << 20


class Rule(NamedTuple):
    """``verdict`` for URLs of ``host`` and its subdomains whose path begins with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z as a-z."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fitting = None
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path), reverse=True):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fitting = F.when(fits, value) if fitting is None else fitting.when(fits, value)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if fitting is None else fitting


def _places(first: np.ndarray, second: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The bits that keys with these two hashes have in a level's filter, probe by probe."""
    for probe in range(PROBES):
        turn = np.uint64((level * PROBES + probe + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        place = (first ^ turn) * (second | np.uint64(1))
        yield (place ^ (place >> np.uint64(31))) % np.uint64(size)


def _held(bits: np.ndarray, level: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether a level's filter has the keys with these two hashes."""
    held = np.ones(len(first), dtype=bool)
    for place in _places(first, second, level, len(bits) * 64):
        held &= (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
    return held


def _filter_of(keys: DataFrame, level: int, size: int) -> np.ndarray:
    """The filter of all ``keys``: tasks set bits in the words they meet, Spark merges the words."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [batch.column(name).to_numpy().view(np.uint64) for name in ("first", "second")]
            places = np.concatenate(list(_places(*hashes, level, size)))
            word, at = np.unique(places >> np.uint64(6), return_inverse=True)
            bits = np.zeros(len(word), dtype=np.uint64)
            np.bitwise_or.at(bits, at, np.uint64(1) << (places & np.uint64(63)))
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(bits.view(np.int64))], names=["word", "bits"])

    merged = keys.mapInArrow(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(size // 64, dtype=np.uint64)
    bits[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return bits


def _hashes(key: Column) -> list[Column]:
    # The constant comes first: after the key it would only continue the first hash, and keys that collide there would again.
    return [F.xxhash64(key).alias("first"), F.xxhash64(F.lit(1), key).alias("second")]


def build_cascade(universe: DataFrame, listed: DataFrame) -> list[np.ndarray] | None:
    """Filters that tell the ``listed`` keys from all others of ``universe``; None if they would be too large.

    Both have a string column ``key``.  Odd levels hold listed keys, even levels
    others.  Each level holds what the one before takes for its own by mistake.
    """
    scratch = Scratch(universe.sparkSession, "url-filter")
    marks = listed.select("key").distinct().withColumn("listed", F.lit(True))
    keys = universe.select("key").filter("key is not null").distinct().join(marks, "key", "left")
    rest = scratch.keep(keys.select(*_hashes(F.col("key")), F.coalesce("listed", F.lit(False)).alias("listed")), "keys")
    levels: list[np.ndarray] = []
    while count := rest.filter(F.col("listed") == (len(levels) % 2 == 0)).count():
        if count * BITS_PER_KEY > 8 * MOST_BYTES:
            return None
        level = len(levels)
        held = F.col("listed") == (level % 2 == 0)
        bits = _filter_of(rest.filter(held), level, -(-count * BITS_PER_KEY // 64) * 64)
        levels.append(bits)
        taken = F.pandas_udf(lambda a, b, bits=bits, level=level: pd.Series(_held(bits, level, a.to_numpy().view(np.uint64), b.to_numpy().view(np.uint64))), "boolean")
        rest = scratch.keep(rest.filter(held | taken("first", "second")), f"after-{level}")
        scratch.drop("keys", f"after-{level - 1}")
    scratch.drop("keys", f"after-{len(levels) - 1}")
    return levels


def mark_listed(df: DataFrame, key_column: str, listed: DataFrame, result: str = "listed") -> DataFrame:
    """``df`` with whether ``key_column`` is among the ``key`` values of ``listed``; a null key is not.

    The filters' size is checked before they go to the tasks; a list of more than
    about 50 million keys is joined instead.
    """
    levels = build_cascade(df.select(F.col(key_column).alias("key")), listed)
    if levels is None:
        marks = listed.select(F.col("key").alias(key_column)).distinct().withColumn(result, F.lit(True))
        return df.drop(result).join(marks, key_column, "left").withColumn(result, F.coalesce(result, F.lit(False)))
    shared = df.sparkSession.sparkContext.broadcast(levels)

    @F.pandas_udf("boolean")
    def member(first: pd.Series, second: pd.Series) -> pd.Series:
        hashes = [column.to_numpy().view(np.uint64) for column in (first, second)]
        answer = np.zeros(len(first), dtype=bool)
        asking = np.arange(len(first))
        for level, bits in enumerate(shared.value):
            asking = asking[_held(bits, level, *(h[asking] for h in hashes))]
            answer[asking] = level % 2 == 0  # stands unless a later level has the key too
        return pd.Series(answer)

    return df.withColumn(result, F.col(key_column).isNotNull() & member(*_hashes(F.coalesce(key_column, F.lit("")))))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], blocked_hosts: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, the ``rule`` that decided and the ``verdict``.

    The longest rule that fits a URL decides.  Without one, hosts among the
    ``key`` values of ``blocked_hosts`` are blocked and all others allowed.  A
    null URL, or one without ``://``, has an empty host and path, and is allowed
    unless the empty host is listed.  Rules are parameters: a few hundred at most.
    """
    url = F.col(url_column).cast("string")
    split = pages.select(F.col(id_column), url_host(url).alias("host"), url_path(url).alias("path"))
    listed = mark_listed(split, "host", blocked_hosts)
    verdict = F.coalesce("_rule.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return listed.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules)).select(
        id_column, "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), "listed"
    )


def tracking_hosts(pages: DataFrame, least_share: float = 0.25) -> DataFrame:
    """Hosts (``key``) of whose URLs at least the given share carries tracking parameters, as advertising feeds do."""
    tracked = F.coalesce(F.col("url").rlike("[?&]utm_"), F.lit(False))
    hosts = pages.groupBy(url_host(F.col("url")).alias("key")).agg((F.count_if(tracked) / F.count("*")).alias("share"))
    return hosts.filter((F.col("key") != "") & (F.col("share") >= least_share)).select("key")
