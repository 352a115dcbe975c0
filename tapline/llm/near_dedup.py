"""Groups of near-duplicate texts: SuperMinHash, banding, exact verification, union-find.

Two texts are linked when their sets of word shingles have a Jaccard
similarity of at least ``percent`` / 100; a group is what links connect.

* Texts with equal sets are one class from the start, so exact copies cost one
  row however many there are.
* Each class puts its signature's bands into buckets; large buckets are dealt
  out to several tasks.  First each class is compared with one other, the one
  it shares most buckets with among each bucket's first member and the member
  before.  That joins most of a group with one comparison a member.
* Then only buckets that still hold several groups give further pairs: each
  member with the neighbours before it that belong elsewhere, or with two of them
  in larger buckets, unless two bits of each signature place already show that the
  sets differ too much.
* In larger buckets that still hold several groups, all members of different
  groups are then compared inside tasks.  Only links that join groups leave a
  task, so a bucket of unlike texts costs time but no pairs.
* Links are confirmed on the full sets, which are made again from the texts that
  need it: texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tapline.llm.bitmap import key_filter, passes
from tapline.llm.components import EDGES, connected_components
from tapline.llm.scratch import Scratch
from tapline.llm.superminhash import signatures
from tapline.llm.words import mix, shingle_sets, text_chunks

#: At a similarity of 0.75, 50 bands of 5 places miss a pair once in 700,000 times.
BANDS, ROWS = 50, 5
#: Neighbours that a class is compared with in a bucket; all pairs of buckets up to this size.
NEIGHBOURS = 16
#: Of these, how many make pairs in larger buckets, whose other pairs are met inside tasks.
LEADS = 2
#: Classes of a bucket that one task orders; a task that compares groups holds two such parts.
BUCKET_PART = 2000

#: Longs that hold one bit of every place.
PLANE = -(-BANDS * ROWS // 64)

_SIGNED = "id long, n int, sum long, xor long, bands array<long>, sketch array<long>"


def _sketches(places: np.ndarray) -> np.ndarray:
    """Two bits of each place of each signature, one plane of ``PLANE`` longs after the other."""
    bits = np.zeros((len(places), 2, PLANE * 64), dtype=bool)
    scrambled = mix(places.view(np.uint64))
    for plane in range(2):
        bits[:, plane, : places.shape[1]] = scrambled >> np.uint64(plane) & np.uint64(1)
    return np.packbits(bits, axis=-1).view(np.int64).reshape(len(places), 2 * PLANE)


def _most_differing(percent: int) -> int:
    """Places in which the bits of two sketches differ at most, for sets that are ``percent`` % similar.

    A differing place shows in three of four cases.  The bound lies 4.5 standard
    deviations above the mean, so it rules out a link 3 times in a million.
    """
    seen = 0.75 * (1 - percent / 100)
    return math.ceil(BANDS * ROWS * seen + 4.5 * math.sqrt(BANDS * ROWS * seen * (1 - seen)))


def _signed(size: int):
    """Set size, set fingerprint and band keys of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, starts in text_chunks(batch.column(1)):
                shingles, at = shingle_sets(data, starts, size)
                places = signatures(shingles, at, BANDS * ROWS)
                sketches = _sketches(places)
                places = places.reshape(-1, BANDS, ROWS)
                keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(places), 1), dtype=np.uint64)
                for row in range(ROWS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + places[:, :, row].view(np.uint64))
                scrambled = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
                padded = np.append(scrambled, np.uint64(0))
                full = np.diff(at) > 0
                total, parity = np.zeros((2, len(full)), dtype=np.uint64)
                total[full] = np.add.reduceat(padded, at[:-1][full])
                parity[full] = np.bitwise_xor.reduceat(padded, at[:-1][full])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(np.diff(at).astype(np.int32)),
                        pa.array(total.view(np.int64)),
                        pa.array(parity.view(np.int64)),
                        *(
                            pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.view(np.int64).reshape(-1))
                            for x in (keys, sketches)
                        ),
                    ],
                    names=["id", "n", "sum", "xor", "bands", "sketch"],
                )

    return run


def _sets(size: int, wanted):
    """The full shingle sets of the texts whose ids the filter lets through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(wanted.value, batch.column(0).to_numpy())))
            for first, last, data, starts in text_chunks(batch.column(1)):
                shingles, at = shingle_sets(data, starts, size)
                sets = pa.ListArray.from_arrays(at.astype(np.int32), shingles.view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), sets], names=["id", "shingles"])

    return run


def _similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    return common * 100 >= (a + b - common) * percent


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """The buckets of each class that hold others too, with their first member and a part for one task."""
    rows = classes.select("id", "n", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size"), F.min(F.struct("id", "n")).alias("head")).filter("size > 1")
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BUCKET_PART)).cast("int")
    return rows.join(shared, "bucket").select("id", "n", "bucket", part.alias("part"), "size", "head")


def _pairs(buckets: DataFrame, neighbours: int, percent: int) -> DataFrame:
    """Each member with a bucket's first and the ``neighbours`` before it, and the number of buckets that say so.

    ``member`` and ``head`` hold id, n, root and sketch.  Members of one root make
    no pair, nor do sets whose sizes or sketches rule a link out; a null sketch
    rules out none.  In a bucket whose ``size`` is above ``neighbours`` + 1, only
    the last ``LEADS`` of the others that are left make a pair.
    """
    before = Window.partitionBy("bucket", "part").orderBy("member.id").rowsBetween(-neighbours, -1)
    others = F.array_union(F.collect_list("member").over(before), F.array("head"))

    def may_link(a: Column) -> Column:
        b = F.col("member")
        differ = [a["sketch"][i].bitwiseXOR(b["sketch"][i]) for i in range(2 * PLANE)]
        places = sum((F.bit_count(x.bitwiseOR(y)) for x, y in zip(differ[:PLANE], differ[PLANE:])), F.lit(0))
        alike = F.least(a["n"], b["n"]) * 100 >= F.greatest(a["n"], b["n"]) * percent
        return (a["id"] < b["id"]) & (a["root"] != b["root"]) & alike & F.coalesce(places <= _most_differing(percent), F.lit(True))

    left = F.transform(F.filter("others", may_link), lambda a: a["id"])
    return (
        buckets.select("member", "size", others.alias("others"))
        .select("size", F.col("member.id").alias("b"), left.alias("left"))
        .select("b", F.explode(F.when(F.col("size") > neighbours + 1, F.slice(F.reverse("left"), 1, LEADS)).otherwise(F.col("left"))).alias("a"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("met"))
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough, as edges."""
    compared = key_filter(pairs.select("a").distinct().union(pairs.select("b").distinct()))
    wanted = texts.sparkSession.sparkContext.broadcast(compared)
    sets = texts.mapInArrow(_sets(shingle_words, wanted), "id long, shingles array<long>")
    return (
        pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .filter(_similar(F.size(F.array_intersect("of_a", "of_b")), F.size("of_a"), F.size("of_b"), percent))
        .select(F.col("b").alias("node"), F.col("a").alias("root"))
    )


def _dealt(rooted: DataFrame) -> DataFrame:
    """Members of buckets with several groups, so that each two of different groups meet in one task.

    A bucket's largest group and its other members are each dealt into parts of
    about ``BUCKET_PART``.  A task holds two parts, ``left`` and ``right``: every
    two parts of the others meet, and each of them meets each of the largest
    group, whose own members need not meet.
    """
    groups = rooted.groupBy("bucket", F.col("member.root").alias("root")).agg(F.count("*").alias("members"))
    mixed = groups.groupBy("bucket").agg(F.sum("members").alias("members"), F.count("*").alias("groups"), F.max(F.struct("members", "root")).alias("largest")).filter("groups > 1")
    parts = lambda members: F.ceil(members / BUCKET_PART).cast("int")
    rows = rooted.join(mixed, "bucket").select(
        "bucket",
        "member.*",
        (F.col("member.root") == F.col("largest.root")).alias("main"),
        parts(F.col("largest.members")).alias("mains"),
        parts(F.col("members") - F.col("largest.members")).alias("others"),
    )
    home = F.pmod(F.xxhash64("id"), F.when(F.col("main"), F.col("mains")).otherwise(F.col("others"))).cast("int")
    task = lambda left, right: F.struct(left.alias("left"), right.alias("right"))
    upto = lambda last: F.sequence(F.lit(0), last - 1)
    own = F.col("home")
    of_main = F.transform(upto(F.col("others")), lambda other: task(other, F.col("others") + own))
    of_other = F.transform(upto(F.col("others") + F.col("mains")), lambda part: task(F.least(own, part), F.greatest(own, part)))
    met = rows.withColumn("home", home).withColumn("part", F.explode(F.when(F.col("main"), of_main).otherwise(of_other)))
    own = F.when(F.col("main"), F.col("others") + F.col("home")).otherwise(F.col("home"))
    return met.select("bucket", "part", "id", "n", "root", "sketch", (F.col("part.left") == own).alias("left"), (F.col("part.right") == own).alias("right"))


def _met(task: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of the left part, each with those of the right part that are of other groups and may be linked to it."""
    ids, root, left, right = (task[name].to_numpy() for name in ("id", "root", "left", "right"))
    n = task["n"].to_numpy().astype(np.int64)
    sketch = task["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, 2 * PLANE)
    others = np.flatnonzero(right)
    sketches = sketch[others]
    for row in np.flatnonzero(left):
        differ = sketches ^ sketch[row]
        places = np.bitwise_count(differ[:, :PLANE] | differ[:, PLANE:]).sum(axis=1)
        alike = np.minimum(n[others], n[row]) * 100 >= np.maximum(n[others], n[row]) * percent
        once = ~left[others] | (ids[others] > ids[row])  # a part that meets itself holds both orders
        yield row, others[(root[others] != root[row]) & once & alike & (places <= _most_differing(percent))]


def _undecided(percent: int):
    """The members of a part that may be linked to one of another group."""

    def run(part: pa.Table) -> pa.Table:
        found = np.zeros(len(part), dtype=bool)
        for row, others in _met(part, percent):
            found[others] = True
            found[row] |= len(others) > 0
        return part.filter(pa.array(found))

    return run


def _joining(percent: int):
    """Links between the groups of a part by their members' full sets, no more than join them."""

    def run(part: pa.Table) -> pa.Table:
        ids, group, n = part["id"].to_numpy(), part["root"].to_numpy().copy(), part["n"].to_numpy().astype(np.int64)
        shingles = part["shingles"].combine_chunks().flatten().to_numpy().view(np.uint64)
        start = np.cumsum(n) - n
        links = []
        for row, others in _met(part, percent):
            others = others[group[others] != group[row]]
            if not len(others):
                continue
            own = shingles[start[row] : start[row] + n[row]]
            at = np.cumsum(n[others]) - n[others]
            theirs = shingles[np.repeat(start[others] - at, n[others]) + np.arange(n[others].sum())]
            shared = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            common = np.add.reduceat(shared.astype(np.int64), at)
            for other in others[common * 100 >= (n[row] + n[others] - common) * percent]:
                if group[other] != group[row]:
                    links.append((ids[row], ids[other]))
                    group[group == group[other]] = group[row]
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"node": ends.max(axis=1), "root": ends.min(axis=1)})

    return run


def _all_links(rooted: DataFrame, texts: DataFrame, scratch: Scratch, shingle_words: int, percent: int) -> DataFrame:
    """Edges that join all groups with linked members in a bucket."""
    dealt = _dealt(rooted)
    undecided = scratch.keep(dealt.groupBy("bucket", "part").applyInArrow(_undecided(percent), dealt.schema), "undecided")
    wanted = texts.sparkSession.sparkContext.broadcast(key_filter(undecided.select("id").distinct()))
    sets = texts.mapInArrow(_sets(shingle_words, wanted), "id long, shingles array<long>").dropDuplicates(["id"])
    return undecided.join(sets, "id").groupBy("bucket", "part").applyInArrow(_joining(percent), EDGES)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the least id of the document's group and ``kept`` marks
    the document that carries it, so exactly one of each group stays.  A text
    with fewer than ``shingle_words`` words is one shingle.  A null, empty or
    wordless text is in no group but its own.  Rows without an id keep a null
    group and stay.  Rows that repeat an id share its group.  Other columns of
    ``docs`` are not read; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = scratch.keep(texts.mapInArrow(_signed(shingle_words), _SIGNED), "signed")
    same_set = ["n", "sum", "xor"]
    firsts = signed.filter("n > 0 and id is not null").groupBy(*same_set).agg(F.min("id").alias("first"))
    members = scratch.keep(signed.select("id", *same_set).join(firsts, same_set, "left").select("id", "n", F.coalesce("first", "id").alias("first")), "members")

    classes = scratch.keep(signed.join(members.filter("id = first and n > 0").select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).drop("sum", "xor"), "classes")
    scratch.drop("signed")
    buckets = scratch.keep(_shared_buckets(classes), "buckets")
    texts = texts.filter("id is not null")
    alone = lambda id, n: F.struct(id.alias("id"), n.alias("n"), id.alias("root"), F.lit(None).cast("array<long>").alias("sketch"))
    first = _pairs(buckets.select("bucket", "part", "size", alone(F.col("id"), F.col("n")).alias("member"), alone(F.col("head.id"), F.col("head.n")).alias("head")), 1, percent)
    best = scratch.keep(first.groupBy("b").agg(F.max(F.struct("met", (-F.col("a")).alias("a"))).alias("best")).select("b", (-F.col("best.a")).alias("a")), "best")
    # Links are stored before they are joined to groups, so that no task needs Python for texts and for groups at once.
    links = scratch.keep(_confirmed(best, texts, shingle_words, percent), "links")
    groups = connected_components(links, scratch, "groups")

    def with_roots(buckets: DataFrame, groups: DataFrame) -> DataFrame:
        grouped = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select("id", F.struct("id", "n", F.coalesce("root", "id").alias("root"), "sketch").alias("member"))
        return buckets.select("id", "bucket", "part", "size").join(grouped, "id").drop("id")

    rooted = with_roots(buckets, groups)
    mixed = rooted.groupBy("bucket").agg(F.min("member.root").alias("least"), F.max("member.root").alias("most"), F.min("member").alias("head")).filter("least != most")
    open_pairs = _pairs(rooted.join(mixed, "bucket"), NEIGHBOURS, percent).join(best, ["a", "b"], "left_anti")
    more = scratch.keep(_confirmed(scratch.keep(open_pairs, "open"), texts, shingle_words, percent), "more-links")
    groups = connected_components(groups.unionByName(more), scratch, "more-groups")

    large = with_roots(buckets.filter(F.col("size") > NEIGHBOURS + 1), groups)  # neighbours are all there is in the others
    rest = scratch.keep(_all_links(large, texts, scratch, shingle_words, percent), "all-links")
    groups = connected_components(groups.unionByName(rest), scratch, "all-groups")

    found = members.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        F.col("id").alias(id_column),
        F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("root", "first").alias("component_id"),
    )
    result = scratch.keep(found.withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))), "result")
    scratch.drop("members", "classes", "buckets", "best", "links", "open", "more-links", "undecided", "all-links")
    return result
