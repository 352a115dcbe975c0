"""Phrases whose words occur together more often than by chance, from a weighted de Bruijn graph.

Texts are cut into pieces at punctuation and line breaks.  The longest phrases,
of ``max_words`` words, are the edges of the graph: each leads from its first
words to its last ones, and weighs as many occurrences as it has.  Edges that
start within the last words of a piece are padded, so the weights of all edges
that leave a node add up to the number of times that the shorter phrase occurs.
Only edges are therefore counted in the texts; all shorter counts follow.

Words are counted first, to name the 64-bit keys that stand for them and to
leave out rare words: a phrase can't be more frequent than its words.  If two
words share a key, both get others.  The most frequent words are written as
small numbers, which take less room in shuffles.

Nodes that always follow each other are compacted to passages, which shows where
a phrase is part of a longer fixed expression.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tapline.llm.bitmap import key_filter, passes
from tapline.llm.scratch import Scratch
from tapline.llm.words import LOWER, mix, text_chunks, word_hashes

UNKNOWN_LANGUAGE = "und"
#: Parts of a word, what parts words, and what ends a piece.
WORD, SPACE, BREAK = range(3)
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[[0x20, 0x09]] = SPACE
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK

#: Words that get a small number in place of their key, from 1 on.
NUMBERED = 1 << 16

_VOCABULARY = "lang string, word string, key long, n long"


def _tokens(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct lower-case words of some texts; which of them each word is; the piece and the text it is in."""
    kinds = KINDS[data]
    inside = kinds == WORD
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[starts] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    begin = np.flatnonzero(begins)
    length = np.flatnonzero(ends) + 1 - begin
    pieces = np.cumsum((kinds == BREAK) | edge[:-1], dtype=np.int64)[begin]
    offsets = np.concatenate([[0], np.cumsum(length)])
    letters = LOWER[data[np.repeat(begin - offsets[:-1], length) + np.arange(offsets[-1])]]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), pieces, np.searchsorted(starts, begin, side="right") - 1


def _key(lang: str, word: bytes, taken: frozenset[int]) -> int:
    """Another key for a word whose first one stands for several."""
    key, n = None, 0
    while key is None or key in taken or 0 <= key <= NUMBERED:
        n += 1
        key = int.from_bytes(hashlib.blake2b(f"{n}:{lang}:".encode() + word, digest_size=8).digest(), "little", signed=True)
    return key


def _texts(batches: Iterator[pa.RecordBatch], clashes: frozenset[int], key_bits: int) -> Iterator[tuple]:
    """For runs of texts: languages, distinct words, distinct pairs of them with their keys, each word's pair and piece."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        names, lang_of = langs.dictionary.to_pylist(), langs.indices.to_numpy()
        seeds = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in names], dtype=np.uint64)
        for first, last, data, starts in text_chunks(batch.column(1)):
            words, codes, pieces, text = _tokens(data, starts)
            if not len(codes):
                continue
            at = np.frombuffer(words.buffers()[1], dtype=np.int64)[: len(words) + 1]
            hashes = word_hashes(np.frombuffer(words.buffers()[2], dtype=np.uint8), at[:-1], np.diff(at))
            lang = lang_of[first:last][text]
            pairs, pair = np.unique(lang.astype(np.int64) * len(words) + codes, return_inverse=True)
            lang, word = np.divmod(pairs, len(words))
            keys = (mix(hashes[word] ^ seeds[lang]) >> np.uint64(64 - key_bits)).view(np.int64)
            for i in np.flatnonzero(np.isin(keys, list(clashes)) | (keys >= 0) & (keys <= NUMBERED)):
                keys[i] = _key(names[lang[i]], words[word[i]].as_py(), clashes)
            yield names, words, lang, word, keys, pair, pieces


def _counted(clashes: frozenset[int], key_bits: int) -> Callable:
    """The distinct words of each run of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, words, lang, word, keys, pair, _ in _texts(batches, clashes, key_bits):
            columns = [pa.array(names).take(pa.array(lang)), words.take(pa.array(word)).cast(pa.large_string()).cast(pa.string()), pa.array(keys), pa.array(np.bincount(pair, minlength=len(keys)))]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "key", "n"])

    return run


def _numbered(keys: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The keys, or the numbers of those in ``common``, whose rows are keys in order and their numbers."""
    if not common.shape[1]:
        return keys
    at = np.minimum(np.searchsorted(common[0], keys), common.shape[1] - 1)
    return np.where(common[0][at] == keys, common[1][at], keys)


def _edges(max_words: int, clashes: frozenset[int], key_bits: int, known_words) -> Callable:
    """The distinct edges of each run of texts: the words from each one on, 0 for those beyond the piece or rare ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, common = known_words.value
        for _, _, _, _, keys, pair, pieces in _texts(batches, clashes, key_bits):
            frequent = passes(wanted, keys)
            ids = np.where(frequent, np.arange(1, len(keys) + 1), 0)[pair]
            window, here = [ids], ids > 0
            for n in range(1, max_words):
                here[len(ids) - n :] = False
                here[:-n] &= (pieces[n:] == pieces[:-n]) & (ids[n:] > 0)
                following = np.zeros_like(ids)
                following[:-n] = ids[n:]
                window.append(np.where(here, following, 0))
            packed = ids
            for following in window[1:]:
                packed = np.unique(packed * (len(keys) + 1) + following, return_inverse=True)[1]
            _, at, count = np.unique(packed, return_index=True, return_counts=True)
            known = ids[at] > 0
            named = np.concatenate([[0], _numbered(keys, common)])
            columns = [pa.array(named[following[at[known]]]) for following in window]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(count[known])], names=[*(f"w{i}" for i in range(max_words)), "n"])

    return run


def _vocabulary(texts: DataFrame, scratch: Scratch, key_bits: int) -> tuple[DataFrame, frozenset[int]]:
    """How often each word occurs, with a key of its own; the keys that several words would have had."""
    clashes: frozenset[int] = frozenset()
    while True:
        counted = texts.mapInArrow(_counted(clashes, key_bits), _VOCABULARY).groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
        vocabulary = scratch.keep(counted, f"vocabulary-{len(clashes)}")
        # With 64 bits, a billion words have one such key at most; so few fit anywhere.
        shared = frozenset(row.key for row in vocabulary.groupBy("key").count().filter("count > 1").select("key").toLocalIterator())
        if not shared:
            return vocabulary, clashes
        clashes |= shared


def _passages(flows: DataFrame, scratch: Scratch, max_words: int) -> DataFrame:
    """The keys of the words around each longest phrase that never occurs without them.

    A node leads on to another if each occurrence of either is part of one edge.
    No piece is endless, so such nodes never form a circle; each finds the first
    of its passage by looking ever further back, twice as far each time.
    """
    nodes = flows.filter(F.size("phrase") == max_words - 1)
    edge = flows.filter(F.size("phrase") == max_words).select("n", "phrase", F.slice("phrase", 1, max_words - 1).alias("from"), F.slice("phrase", 2, max_words - 1).alias("to"))
    for side in ("from", "to"):
        edge = edge.join(nodes.select(F.col("phrase").alias(side), "n"), [side, "n"], "left_semi")
    edge = scratch.keep(edge.select("phrase", "from", "to"), "fixed-edges")
    heads = edge.select(F.col("from").alias("node")).join(edge.select(F.col("to").alias("node")), "node", "left_anti")
    found = edge.select(F.col("to").alias("node"), F.col("from").alias("top"), F.lit(1).alias("hops")).unionByName(heads.select("node", F.col("node").alias("top"), F.lit(0).alias("hops")))
    step = 0
    while True:
        found = scratch.keep(found, f"passages-{step}")
        above = found.filter("hops > 0").select(F.col("node").alias("top"), F.col("top").alias("next"), F.col("hops").alias("more"))
        if found.join(above, "top", "left_semi").isEmpty():
            break
        found = found.join(above, "top", "left").select("node", F.coalesce("next", "top").alias("top"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"))
        step += 1
    ends = F.transform(F.array_sort(F.collect_list(F.struct("hops", F.element_at("node", -1).alias("key")))), lambda x: x["key"])
    whole = found.groupBy("top").agg(ends.alias("ends")).select("top", F.concat(F.slice("top", 1, max_words - 2), "ends").alias("passage"))
    return edge.join(found, edge["from"] == found["node"]).join(whole, "top").select("phrase", "passage")


def _score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a * a / (left * right), rounded down; exact for counts below 10^16."""
    exact = [x.cast("decimal(19,0)") for x in (a, a, left, right)]
    top, below = F.lit(1_000_000).cast("decimal(7,0)") * (exact[0] * exact[1]), exact[2] * exact[3]
    return F.call_function("div", top, below)


def _first_rows(scored: DataFrame, most: int) -> DataFrame:
    """Each language's best phrases, ranked; every task first drops what can't be among them."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    dealt = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "part"], ["lang"]):
        dealt = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).filter(F.col("rank") <= most)
    return dealt.drop("part")


def mine_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, most: int = 2000, absorb_percent: int = 50, text_column: str = "text", lang_column: str = "lang", key_bits: int = 64) -> DataFrame:
    """Each language's ``most`` best phrases of 2 to ``max_words`` words: lang, rank, phrase, a, l, r, n, score, passage.

    ``a`` is how often the phrase occurs, at least ``min_count`` times.  Cut in
    two, its parts occur ``l`` and ``r`` times; of all cuts that with the least
    score counts, of equal ones the first.  The score is ``a * a / (l * r)`` in
    millionths.  ``n`` is the number of words in the language.  A phrase is left
    out if a longer one that holds it occurs at least ``absorb_percent`` % as
    often.  ``passage`` is the longer expression around a phrase of
    ``max_words`` words whose parts never occur without each other, or null.

    A-Z count as a-z.  Phrases don't reach over punctuation or line breaks.  A
    null language is ``und``; null and empty texts have no words.  Repeated rows
    count each time.  Other columns are not read; an empty table gives no rows.
    Fewer ``key_bits`` only make words share keys more often.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_column).cast("string").alias("text"))
    vocabulary, clashes = _vocabulary(texts, scratch, key_bits)
    frequent = vocabulary.filter(F.col("n") >= min_count)
    spark = texts.sparkSession
    common = frequent.orderBy(F.col("n").desc(), "key").limit(NUMBERED).select("key").toArrow()["key"].to_numpy()
    order = np.argsort(common)
    numbers = np.stack([common[order], order + 1])
    known_words = spark.sparkContext.broadcast((key_filter(frequent.select("key")), numbers))
    small = spark.createDataFrame(pa.table({"key": numbers[0], "number": numbers[1]}))
    frequent = frequent.join(F.broadcast(small), "key", "left").select("lang", "word", F.coalesce("number", "key").alias("key"))
    words = [f"w{i}" for i in range(max_words)]
    edges = texts.mapInArrow(_edges(max_words, clashes, key_bits, known_words), f"{' long, '.join(words)} long, n long").groupBy(*words).agg(F.sum("n").alias("n"))

    # An edge counts toward the node it leaves, toward that node's first words, and alone if it is frequent.
    phrase = lambda size: F.struct(*(F.col(word) if i < size else F.lit(0).cast("long").alias(word) for i, word in enumerate(words)), "n")
    counts = [F.when((F.col(words[size - 1]) != 0) & (F.lit(size < max_words) | (F.col("n") >= min_count)), phrase(size)) for size in range(1, max_words + 1)]
    counted = edges.select(F.inline(F.array_compact(F.array(*counts)))).groupBy(*words).agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    flows = scratch.keep(counted.select(F.array_remove(F.array(*words), 0).alias("phrase"), "n"), "flows")

    longer = flows.filter(F.size("phrase") > 2)
    inner = [F.slice("phrase", start, F.size("phrase") - 1) for start in (1, 2)]
    absorbing = longer.select(F.explode(F.array(*inner)).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("longer"))
    kept = flows.filter(F.size("phrase") > 1).join(absorbing, "phrase", "left").filter(F.coalesce(F.col("longer") * 100 < F.col("n") * absorb_percent, F.lit(True)))
    part = lambda name: flows.select(F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cuts = kept.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut"))
    parts = cuts.withColumns({"l_part": F.slice("phrase", F.lit(1), F.col("cut")), "r_part": F.slice("phrase", F.col("cut") + 1, F.size("phrase") - F.col("cut"))})
    scored = parts.join(part("l"), "l_part").join(part("r"), "r_part").withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    best = scored.groupBy("phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("phrase", "a", "best.*")

    # Words take the places of their keys; the passages are named only for what is returned.
    named = scratch.keep(_named(best.withColumn("keys", F.col("phrase")), "phrase", frequent), "scored")
    first = _first_rows(named, most)
    passages = _named(first.select(F.col("keys").alias("phrase")).join(_passages(flows, scratch, max_words), "phrase").withColumnRenamed("phrase", "keys"), "passage", frequent)
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    longer_than = F.when(F.size(F.split("passage", " ")) > max_words, F.col("passage")).alias("passage")
    result = first.join(passages.select("keys", "passage"), "keys", "left").join(totals, "lang")
    return result.select("lang", "rank", "phrase", "a", "l", "r", "n", "score", longer_than)


def _named(rows: DataFrame, column: str, vocabulary: DataFrame) -> DataFrame:
    """``rows``, which ``keys`` tells apart, with the keys in ``column`` replaced by a text, and the words' language."""
    names = vocabulary.select("key", F.col("lang"), "word")
    word = F.struct("place", "word")
    texts = rows.select("keys", F.posexplode(column).alias("place", "key")).join(names, "key").groupBy("keys").agg(F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(word)), lambda x: x["word"]), " ").alias(column))
    return rows.drop(column).join(texts, "keys")
