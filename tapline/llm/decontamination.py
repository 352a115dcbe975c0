"""Benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, units and names turn into typed placeholders,
all other words count as written, without case and outer punctuation.  Windows
of template words are joined by hash, and so are windows of the words as written,
which find what was copied however many numbers it has.  A match only stands if
its placeholders are filled consistently: what was equal in the question is equal in the
document, and what was different is different.  Windows that match word for
word stand in any case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tapline.llm.bitmap import key_filter, passes
from tapline.llm.words import mix, text_chunks, word_hashes, word_spans

#: Units and number words that are placeholders, without case.
UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds
ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months
year years cent cents dollar dollars euro euros percent degree degrees meter meters metre metres kilometer kilometers""".split()
NUMBERS = """one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen
nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million half twice double triple""".split()

#: Words of a window, and how many of them at least are no placeholders if others may stand in their place.
WINDOW, LITERAL = 8, 4
#: Questions with fewer words can't be told from ordinary text.
SHORTEST = 5

_PLAIN = np.ones(256, dtype=bool)
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = False
_NUMBER, _UNIT, _NAME = np.array([11, 12, 13], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS = "id long, window long, at int, size int, slots array<string>"


def _listed(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    begin, length, _ = word_spans(data, np.array([0, len(data)]))
    return word_hashes(data, begin, length)


def _template(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's first byte, length, hash, template hash and whether it is a placeholder; the first word of each text."""
    begin, length, _ = word_spans(data, starts)
    end = begin + length
    places = np.arange(len(data))
    following = np.minimum.accumulate(np.where(_PLAIN[data], places, len(data))[::-1])[::-1]
    preceding = np.maximum.accumulate(np.where(_PLAIN[data], places, -1))
    opens = np.ones(len(begin), dtype=bool)  # at a sentence's start a capital says nothing
    opens[1:] = np.isin(data[end[:-1] - 1], np.frombuffer(b".!?:", dtype=np.uint8))
    opens[np.isin(begin, starts)] = True
    first, last = following[begin], preceding[end - 1] + 1
    worded = first < last
    first, last, opens = first[worded], last[worded], opens[worded]
    hashes = word_hashes(data, first, last - first)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data < 58))])
    second = data[np.minimum(first + 1, len(data) - 1)] if len(data) else data
    capital = (data[first] >= 65) & (data[first] <= 90) | (data[first] == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    number = (digits[last] > digits[first]) | np.isin(hashes, _listed(NUMBERS))
    unit = ~number & np.isin(hashes, _listed(UNITS))
    name = ~number & ~unit & capital & ~opens
    template = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], hashes)
    return first, last - first, hashes, template, number | unit | name, np.searchsorted(first, starts)


def _windows(sizes: list[int], wanted=None, whole: bool = False):
    """Windows of the given sizes; only those in the filter ``wanted``, or those of questions (``whole``).

    A window with placeholders also comes as written, then without ``slots``.
    One without placeholders is the same either way.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, _, data, starts in text_chunks(batch.column(1)):
                first, length, written, template, placeholder, words = _template(data, starts)
                owner = np.repeat(np.arange(len(starts) - 1), np.diff(words))
                left = words[1:][owner] - np.arange(len(template))
                literals = np.concatenate([[0], np.cumsum(~placeholder)])
                running = np.zeros((2, len(template)), dtype=np.uint64)
                for size in range(1, min(max(sizes, default=0), len(template)) + 1):
                    count = len(template) - size + 1
                    running = [mix(so_far[:count] * _ODD + hashes[size - 1 :]) for so_far, hashes in zip(running, (template, written))]
                    if size not in sizes:
                        continue
                    inside = left[:count] >= size
                    if whole:  # a question shorter than a window is one window
                        inside &= np.diff(words)[owner[:count]] >= WINDOW if size == WINDOW else np.diff(words)[owner[:count]] == size
                    literal = literals[size:] - literals[:count]
                    for keys, fits, slotted in ((running[0], literal >= min(LITERAL, size - 1), True), (running[1], literal < size, False)):
                        at = np.flatnonzero(inside & fits)
                        if wanted is not None:
                            at = at[passes(wanted.value, keys[at])]
                        slots = [
                            [data[first[i] : first[i] + length[i]].tobytes().decode(errors="replace").lower() for i in range(a, a + size) if placeholder[i]]
                            if slotted
                            else None
                            for a in at
                        ]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(ids[row + owner[at]], pa.int64()),
                                pa.array(keys[at].view(np.int64)),
                                pa.array((at - words[owner[at]]).astype(np.int32)),
                                pa.array(np.full(len(at), size, dtype=np.int32)),
                                pa.array(slots, pa.list_(pa.string())),
                            ],
                            names=["id", "window", "at", "size", "slots"],
                        )

    return run


def _one_to_one(pairs: Column) -> Column:
    """Whether (question, document) pairs match each value with one other only."""
    distinct = lambda side: F.size(F.array_distinct(F.transform(pairs, lambda pair: pair[side])))
    return (distinct("asked") == F.size(pairs)) & (distinct("found") == F.size(pairs))


def find_leaks(docs: DataFrame, questions: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_share: float = 0.5) -> DataFrame:
    """Questions found in documents: id, ``item_id`` and the ``share`` of the question's words that is there.

    ``questions`` has ``item_id`` and ``text``.  A question counts as leaked
    from ``least_share`` of its words on, in windows of eight; a question of
    five to seven words must be there whole, and shorter ones are never found.
    Null and empty texts hold nothing; rows without an id are left out; rows
    that repeat an id or a question count together.  The tasks hold a filter of
    fixed size; the join behind it takes any number of questions.
    """
    spark = docs.sparkSession
    asked = questions.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string").alias("text")).filter("id is not null").dropDuplicates()
    sizes = list(range(SHORTEST, WINDOW + 1))
    of_questions = asked.mapInArrow(_windows(sizes, whole=True), _WINDOWS).select(F.col("id").alias("item_id"), "window", F.col("at").alias("item_at"), "size", F.col("slots").alias("item_slots"))
    wanted = spark.sparkContext.broadcast(key_filter(of_questions.select("window")))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).filter("id is not null")
    end = F.col("item_at") + F.col("size")
    lengths = of_questions.groupBy("item_id").agg(F.coalesce(F.max(F.when(F.col("item_slots").isNotNull(), end)), F.max(end)).alias("words"))
    pair = lambda asked, found: F.struct(asked.alias("asked"), found.alias("found"))
    filled = lambda slots: F.coalesce(F.size(slots), F.lit(0)) > 0
    as_written = ~(filled("item_slots") & filled("slots"))
    places = F.sequence("item_at", F.col("item_at") + F.col("size") - 1)
    all_of = lambda several: F.array_distinct(F.flatten(F.collect_set(several)))
    run = ["id", "item_id", "shift"]
    return (
        texts.mapInArrow(_windows(sizes, wanted), _WINDOWS)
        .join(of_questions, ["window", "size"])
        .withColumn("shift", F.col("at") - F.col("item_at"))
        .groupBy(*run)
        .agg(
            all_of(F.zip_with("item_slots", "slots", pair)).alias("pairs"),
            all_of(places).alias("covered"),
            all_of(F.when(as_written, places)).alias("copied"),
        )
        .withColumn("covered", F.when(_one_to_one(F.col("pairs")), F.col("covered")).otherwise(F.col("copied")))
        .groupBy("id", "item_id")
        .agg(F.size(all_of("covered")).alias("found"))
        .join(lengths, "item_id")
        .select(F.col("id").alias(id_column), "item_id", F.least(F.col("found") / F.col("words"), F.lit(1.0)).alias("share"))
        .filter(F.col("share") >= least_share)
    )


def mark_leaks(docs: DataFrame, questions: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_share: float = 0.5) -> DataFrame:
    """One row per document: id, the sorted ``item_ids`` found in it, and whether it is ``contaminated``."""
    leaks = find_leaks(docs, questions, id_column, text_column, least_share).groupBy(id_column).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    marked = docs.select(id_column).join(leaks, id_column, "left")
    none = F.array().cast("array<bigint>")
    return marked.select(id_column, F.coalesce("item_ids", none).alias("item_ids"), F.col("item_ids").isNotNull().alias("contaminated"))
