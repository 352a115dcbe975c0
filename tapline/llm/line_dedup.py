"""Removal of line runs that occurred before, found with a distributed suffix structure.

A document is a sequence of line ids.  Prefix doubling names the run of 1, 2,
4, ... lines from every line on: the name of a doubled run is made of the names
of its halves, so runs are equal exactly if their names are.  Any run's name
follows from two overlapping runs whose length is a power of two.  All places
with one name form an interval of the corpus's suffix array whose common
prefix has at least that length.  Only equality counts here, so names are
hashes and the suffixes needn't be sorted: doubling stays within a document,
and grouping the intervals takes the only shuffle that mixes documents.

A copied run counts from ``min_words`` words on.  It is enough to look up, for
each line, the shortest run of so many words that begins there and the
shortest that ends there: together they cover each maximal copied run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tapline.llm.expressions import words_of

_DOC = ["id", "version"]


def _lines(docs: DataFrame) -> DataFrame:
    """The lines that have words, with their place and what comes before them; equal rows count once."""
    by_line = Window.partitionBy(*_DOC).orderBy("line")
    return (
        docs.select(*_DOC, F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .select(*_DOC, "line", F.xxhash64("content").alias("name"), F.size(words_of(F.col("content"))).cast("long").alias("words"))
        .filter("words > 0")
        .dropDuplicates([*_DOC, "line"])
        .withColumn("after", F.sum("words").over(by_line))
        .withColumn("before", F.col("after") - F.col("words"))
        .withColumn("place", F.row_number().over(by_line))
    )


def _run_name(length: Column, from_first: Column, to_last: Column) -> Column:
    """The name of a run from the names of the two doubled runs that cover it."""
    power = F.floor(F.log2(length + F.lit(0.5))).cast("int")
    return F.xxhash64(length, F.get(from_first, power), F.get(to_last, power))


def _short_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of ``min_words`` words that begin or end at a line."""
    forward = Window.partitionBy(*_DOC).orderBy("before")
    levels = [F.col("name")]
    named = lines.withColumn("name_0", F.col("name"))
    for level in range(min_words.bit_length() - 1):
        half = F.col(f"name_{level}")
        named = named.withColumn(f"name_{level + 1}", F.xxhash64(half, F.lead(half, 1 << level).over(forward)))
        levels.append(F.col(f"name_{level + 1}"))
    ending = [F.lag(f"name_{k}", (1 << k) - 1).over(forward) for k in range(len(levels))]
    named = named.select(*_DOC, "line", "place", "before", "after", F.array(*(f"name_{k}" for k in range(len(levels)))).alias("starting"), F.array(*ending).alias("ending"))

    ahead = forward.rangeBetween(0, min_words - 1)
    behind = Window.partitionBy(*_DOC).orderBy("after").rangeBetween(1 - min_words, 0)
    both = named.select(
        *_DOC,
        "place",
        "line",
        F.struct(F.col("place").alias("first"), F.last("place").over(ahead).alias("last"), F.col("line").alias("from"), F.last("line").over(ahead).alias("to"), F.col("starting"), F.last("ending").over(ahead).alias("ending"), (F.last("after").over(ahead) - F.col("before")).alias("words")).alias("a"),
        F.struct(F.first("place").over(behind).alias("first"), F.col("place").alias("last"), F.first("line").over(behind).alias("from"), F.col("line").alias("to"), F.first("starting").over(behind).alias("starting"), F.col("ending"), (F.col("after") - F.first("before").over(behind)).alias("words")).alias("b"),
    )
    length = F.col("last") - F.col("first") + 1
    return (
        both.select(*_DOC, F.inline(F.when(F.col("a.last") == F.col("b.first"), F.array("a")).otherwise(F.array("a", "b"))))
        .filter(F.col("words") >= min_words)
        .select(*_DOC, "first", "last", "from", "to", _run_name(length, F.col("starting"), F.col("ending")).alias("run"))
    )


def copied_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Maximal line runs that repeat earlier text: ``id``, ``version``, first line ``from`` and last line ``to``."""
    runs = _short_runs(_lines(docs), min_words)
    here = F.struct(*_DOC, "first", "last")
    originals = runs.groupBy("run").agg(F.min(here).alias("original"), F.count("*").alias("times")).filter("times > 1").drop("times")
    other_text = (F.col("original.id") != F.col("id")) | (F.col("original.version") != F.col("version"))
    copies = runs.join(originals, "run").filter(other_text | (F.col("original.last") < F.col("first")))
    in_order = Window.partitionBy(*_DOC).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        copies.withColumn("opens", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*_DOC, "run")
        .agg(F.min("from").alias("from"), F.max("to").alias("to"))
        .drop("run")
    )


def remove_copied_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` without the line runs that occurred earlier, with the number of ``removed_lines``.

    A line goes if it lies in a run of lines with ``min_words`` words or more
    that occurs before: in a document with a lower id, or further up in the
    same text without overlap.  The first copy always stays.  Shorter repeats,
    such as licence lines, stay everywhere.  Lines without words go when the
    lines with words on both sides go.  A text copied whole becomes empty; a null text stays null.
    Rows without an id are left alone; rows equal in id and text count once and
    are changed alike; of texts that share an id, either may be the first.
    """
    version = F.xxhash64(F.col(text_column).cast("string"))
    keyed = docs.select(F.col(id_column).alias("id"), version.alias("version"), F.col(text_column).cast("string").alias("text"))
    runs = copied_runs(keyed.filter("id is not null and text is not null"), min_words)
    per_text = runs.groupBy(F.col("id").alias("_of"), F.col("version").alias("_version")).agg(F.collect_list(F.struct("from", "to")).alias("_runs"))
    lines = F.split(F.col(text_column), "\n")
    copied = lambda at: F.exists("_runs", lambda run: (at >= run["from"]) & (at <= run["to"]))
    left = F.array_join(F.filter(lines, lambda _, at: ~copied(at)), "\n")
    removed = F.aggregate("_runs", F.lit(0), lambda total, run: total + run["to"] - run["from"] + 1)
    joined = docs.drop("removed_lines").join(per_text, (F.col(id_column) == F.col("_of")) & (version == F.col("_version")), "left")
    return joined.withColumns(
        {text_column: F.when(F.col("_runs").isNull(), F.col(text_column)).otherwise(left), "removed_lines": F.coalesce(removed, F.lit(0))}
    ).drop("_of", "_version", "_runs")
