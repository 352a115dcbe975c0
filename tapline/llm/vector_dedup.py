"""Groups of embeddings that point the same way, by a neighbour graph refined through neighbours of neighbours.

Two vectors are linked when their cosine is at least a threshold; a group is
what links connect.

* Equal vectors are one class from the start.
* Random hyperplanes deal the classes to small groups several times.  In each
  group every class is compared with the others and remembers the nearest.
* A round then brings each class together with its neighbours and with those
  that name it as one, and all of these are compared in turn.
* A list whose neighbours are all linked is saturated: it is enlarged by the
  nearest classes outside the group of linked ones found so far.  Dense groups
  can so find each other however many members they have.
* A fixed number of classes are compared with all others to audit what was
  found.  Below the wanted recall, all this starts again from new hyperplanes.

Links are counted within the groups.  Vectors within half the linking angle of a
group's middle are all linked to each other, so only the others are compared,
in blocks.  No pairs leave a task, only links that join groups and counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from tapline.llm.components import EDGES, connected_components
from tapline.llm.scratch import Scratch
from tapline.llm.words import mix

#: Times that hyperplanes deal out the classes before each descent, and the classes they aim to leave together.
STARTS, TOGETHER = 6, 24
#: Neighbours in a list, and again as many if it is saturated.
NEIGHBOURS = 6
#: Classes that are compared with each other at once; rows of a block when links are counted.
MOST_TOGETHER, BLOCK = 128, 1000
#: Classes that are compared with all others, and the share of their links that must lie within the groups.
AUDITED, RECALL = 500, 0.99
#: Members that the middle of a group is made of.
MIDDLE = 8

_FOUND = "id long, other long, cosine double"


def _bytes(size: int, kind: str) -> Callable:
    """Vectors as bytes, zeros appended up to ``size`` numbers; null for those that link with nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy()
            row = np.repeat(np.arange(len(length)), length)
            place = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
            values = np.zeros((len(length), size), dtype=kind)
            values[row, place] = pc.fill_null(batch.column(1).flatten(), math.nan).to_numpy()
            usable = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
            vectors = pa.array([v.tobytes() if ok else None for v, ok in zip(values, usable, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), vectors], names=["id", "vector"])

    return run


def _units(vectors: pa.Array, kind: str) -> np.ndarray:
    """Vectors of length one, in double precision."""
    if not len(vectors):
        return np.zeros((0, 1))
    values = np.frombuffer(b"".join(vectors.to_pylist()), dtype=kind).reshape(len(vectors), -1).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)  # so that no square is too large or small
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _planes(kind: str, bits: int, turn: int) -> Callable:
    """The groups that random hyperplanes deal each class to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch.column(1), kind)
            for start in range(STARTS):
                normals = np.random.default_rng([turn, start]).standard_normal((units.shape[1], bits))
                sides = (units @ normals > 0) @ (1 << np.arange(bits, dtype=np.int64))
                keys = mix(sides.astype(np.uint64) * np.uint64(STARTS) + np.uint64(start)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column(0)], names=["bucket", "id"])

    return run


def _gathered(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, roots and unit vectors of each group of ordered rows."""
    held = None
    for batch in batches:
        rows = [batch.column(name).to_numpy() for name in ("bucket", "part", "id", "root")] + [_units(batch.column("vector"), kind)]
        if held is not None and batch.num_rows:
            rows = [np.concatenate(both) for both in zip(held, rows, strict=True)]
        elif held is not None:
            continue
        bucket, part, *values = rows
        cuts = [0, *(np.flatnonzero((bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])) + 1).tolist()]
        for first, last in zip(cuts, cuts[1:]):
            yield tuple(v[first:last] for v in values)
        held = [v[cuts[-1] :] for v in rows]
    if held is not None and len(held[0]):
        yield tuple(held[2:])


def _nearest(kind: str, least: float) -> Callable:
    """For each class of a group its nearest ones with their cosines; links that join the group's roots, without a cosine."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, roots, units in _gathered(batches, kind):
            if len(ids) < 2:
                continue
            cosines = units @ units.T
            np.fill_diagonal(cosines, -2)
            linked = cosines >= least
            most = min(NEIGHBOURS, len(ids) - 1)
            near = np.argpartition(-cosines, most - 1, axis=1)[:, :most]
            row = np.repeat(np.arange(len(ids)), most)
            saturated = np.flatnonzero(np.take_along_axis(linked, near, axis=1).all(axis=1))
            elsewhere = np.where(roots[saturated, None] == roots, -2, cosines[saturated])
            far = np.argpartition(-elsewhere, most - 1, axis=1)[:, :most]
            known = np.take_along_axis(elsewhere, far, axis=1).reshape(-1) > -2
            row = np.concatenate([row, np.repeat(saturated, most)[known]])
            near = np.concatenate([near.reshape(-1), far.reshape(-1)[known]])
            group = np.unique(roots, return_inverse=True)[1]
            while True:  # each class takes the least group of those it is linked to
                least_group = np.minimum(group, np.where(linked, group, len(ids)).min(axis=1))
                lowest = np.full(len(ids), len(ids))
                np.minimum.at(lowest, group, least_group)
                if (lowest[group] == group).all():
                    break
                group = lowest[group]
            first = np.zeros(len(ids), dtype=np.int64)
            first[group[::-1]] = roots[::-1]
            joined = roots != first[group]
            left = np.concatenate([ids[row], roots[joined]])
            right = np.concatenate([ids[near], first[group][joined]])
            cosine = pa.array(np.concatenate([cosines[row, near], np.zeros(joined.sum())]), mask=np.arange(len(left)) >= len(row))
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), cosine], names=["id", "other", "cosine"])

    return run


def _compared(groups: DataFrame, classes: DataFrame, kind: str, least: float) -> DataFrame:
    """What each class finds in its groups, given by ``bucket`` and ``id``; large groups are dealt to parts."""
    parts = groups.groupBy("bucket").agg(F.ceil(F.count("*") / MOST_TOGETHER).alias("parts")).filter("parts > 1")
    dealt = groups.join(parts, "bucket", "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("id", "bucket"), F.col("parts")), F.lit(0)).cast("long"))
    rows = dealt.select("bucket", "part", "id").join(classes.select("id", "root", "vector"), "id")
    return rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part").mapInArrow(_nearest(kind, least), _FOUND)


def _shortened(found: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Each class's list: its nearest classes, and the nearest of other groups if the list is saturated."""
    roots = classes.select("id", "root")
    pairs = found.groupBy("id", "other").agg(F.max("cosine").alias("cosine")).join(roots, "id").join(roots.select(F.col("id").alias("other"), F.col("root").alias("other_root")), "other")
    order = [F.col("cosine").desc(), "other"]
    near = F.row_number().over(Window.partitionBy("id").orderBy(*order))
    far = F.row_number().over(Window.partitionBy("id", F.col("root") == F.col("other_root")).orderBy(*order))
    kept = (F.col("near") <= NEIGHBOURS) | (F.col("root") != F.col("other_root")) & (F.col("far") <= NEIGHBOURS) & (F.col("last") >= least)
    last = F.min(F.when(F.col("near") <= NEIGHBOURS, F.col("cosine"))).over(Window.partitionBy("id"))
    return pairs.withColumns({"near": near, "far": far}).withColumn("last", last).filter(kept).select("id", "other", "cosine")


def _audit(classes: DataFrame, kind: str, least: float) -> tuple[float, list[tuple[int, int]]]:
    """The share of some classes' links that lie within their groups, and links that join them to others."""
    sample = classes.orderBy(F.xxhash64("id")).limit(AUDITED).select("id", "root", "vector").toArrow().combine_chunks()
    if not len(sample):
        return 1.0, []
    ids, roots, units = sample["id"].to_numpy(), sample["root"].to_numpy(), _units(sample["vector"].combine_chunks(), kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, root = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            linked = (units @ _units(batch.column(2), kind).T >= least) & (ids[:, None] != own)
            missed = linked & (roots[:, None] != root)
            example = root[missed.argmax(axis=1)] if len(own) else np.zeros(len(ids), dtype=np.int64)
            example = pa.array(example, mask=~missed.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(roots), example, pa.array(linked.sum(axis=1)), pa.array(missed.sum(axis=1))], names=["node", "root", "links", "missed"])

    seen = classes.select("id", "root", "vector").mapInArrow(run, "node long, root long, links long, missed long").groupBy("node").agg(F.sum("links").alias("links"), F.sum("missed").alias("missed"), F.min("root").alias("root")).collect()
    links = sum(r.links for r in seen)
    return 1 - sum(r.missed for r in seen) / max(links, 1), [(r.node, r.root) for r in seen if r.missed]


def _grouped(classes: DataFrame, scratch: Scratch, kind: str, least: float) -> DataFrame:
    """The classes with the least class of their group as ``root``."""
    bits = max(1, math.ceil(math.log2(max(classes.count(), 1) / TOGETHER)))
    rooted, edges, pairs = classes.withColumn("root", F.col("id")), None, None
    name = turn = 0
    while True:
        groups = classes.select("id", "vector").mapInArrow(_planes(kind, bits, turn), "bucket long, id long")
        while True:
            found = scratch.keep(_compared(groups, rooted, kind, least), f"found-{name}")
            links = found.filter("cosine is null").select(F.col("id").alias("node"), F.col("other").alias("root"))
            joined = not links.isEmpty()
            if joined:
                edges = links if edges is None else edges.unionByName(links)
                edges = connected_components(edges, scratch, f"groups-{name}")
                rooted = scratch.keep(classes.join(edges.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id")), f"rooted-{name}")
            new = found.filter("cosine is not null")
            pairs = scratch.keep(_shortened(new if pairs is None else pairs.unionByName(new), rooted, least), f"lists-{name}")
            scratch.drop(f"found-{name}", f"lists-{name - 1}")
            name += 1
            if not joined and name > 1:
                break
            ends = F.array(F.struct(F.col("id").alias("bucket"), "id"), F.struct(F.col("id").alias("bucket"), F.col("other").alias("id")), F.struct(F.col("other").alias("bucket"), "id"))
            groups = pairs.select(F.inline(ends)).distinct()
        recall, missed = _audit(rooted, kind, least)
        if missed:
            more = classes.sparkSession.createDataFrame(missed, EDGES)
            edges = connected_components(more if edges is None else edges.unionByName(more), scratch, f"audited-{name}")
            rooted = scratch.keep(classes.join(edges.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id")), f"audited-roots-{name}")
        if recall >= RECALL:
            return rooted
        turn += 1


def _central(kind: str, least: float) -> Callable:
    """Whether each class lies within half the linking angle of the middle of its group."""
    half = math.cos(math.acos(least) / 2) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            middle = sum(_units(batch.column(f"middle_{i}"), kind) for i in range(MIDDLE))
            cosines = (middle * _units(batch.column("vector"), kind)).sum(axis=1)
            core = cosines >= half * np.linalg.norm(middle, axis=1)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("root", "id", "weight", "vector")), pa.array(core)], names=["root", "id", "weight", "vector", "core"])

    return run


def _counted(kind: str, least: float) -> Callable:
    """Links between the outer classes of one block and all classes of another, as a number for each class."""

    def run(block: pa.Table) -> pa.Table:
        ids, weight, core, outer = (block[name].to_numpy() for name in ("id", "weight", "core", "outer"))
        units = _units(block["vector"].combine_chunks(), kind)
        linked = (units[outer] @ units[~outer].T >= least) & (ids[outer][:, None] != ids[~outer])
        counts = [linked @ weight[~outer], (weight[outer] @ linked)[core[~outer]]]
        return pa.table({"id": np.concatenate([ids[outer], ids[~outer][core[~outer]]]), "links": np.concatenate(counts).astype(np.int64)})

    return run


def _links(rooted: DataFrame, scratch: Scratch, kind: str, least: float) -> DataFrame:
    """How many other vectors each class of a group of several is linked to, besides its own copies."""
    sample = [F.min_by("vector", F.xxhash64(F.lit(i), "id")).alias(f"middle_{i}") for i in range(MIDDLE)]
    middles = rooted.groupBy("root").agg(F.count("*").alias("size"), *sample).filter("size > 1").drop("size")
    schema = "root long, id long, weight long, vector binary, core boolean"
    members = scratch.keep(rooted.join(middles, "root").mapInArrow(_central(kind, least), schema), "members")
    sizes = members.groupBy("root").agg(F.sum(F.when(F.col("core"), F.col("weight")).otherwise(0)).alias("central"), F.ceil(F.count_if(~F.col("core")) / BLOCK).cast("int").alias("outer_parts"), F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    sized = members.join(sizes, "root")
    part = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    columns = ["root", "id", "weight", "vector", "core"]
    mixed = sized.filter("outer_parts > 0")
    outer = mixed.filter("not core").select(*columns, F.lit(True).alias("outer"), part("outer_parts").alias("x"), every("parts").alias("y"))
    inner = mixed.select(*columns, F.lit(False).alias("outer"), every("outer_parts").alias("x"), part("parts").alias("y"))
    compared = outer.unionByName(inner).groupBy("root", "x", "y").applyInArrow(_counted(kind, least), "id long, links long")
    central = sized.filter("core").select("id", (F.col("central") - F.col("weight")).alias("links"))
    return central.unionByName(compared).groupBy("id").agg(F.sum("links").alias("links"))


def near_vectors(vectors: DataFrame, least: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors whose cosine with it is at least
    ``least``, in double precision.  ``component_id`` is the least id of its
    group and ``kept`` marks the vector that carries it.  Vectors that are null,
    all zero or hold a null or non-finite number link with nothing, nor do rows
    without an id.  A shorter vector counts as if zeros followed.  Rows that
    repeat an id are vectors of their own.  Other columns are not read; an empty
    table gives no rows.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    kind = "<f4" if dict(vectors.dtypes)[vector_column] == "array<float>" else "<f8"
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>" if kind == "<f4" else "array<double>").alias("vector"))
    size = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    rows = scratch.keep(rows.mapInArrow(_bytes(size, kind), "id long, vector binary"), "rows")
    distinct = rows.filter("id is not null and vector is not null").groupBy("vector").agg(F.count("*").alias("weight"))
    classes = scratch.keep(distinct.select(F.monotonically_increasing_id().alias("id"), "vector", "weight"), "classes")
    rooted = _grouped(classes, scratch, kind, least)
    known = rooted.join(_links(rooted, scratch, kind, least), "id", "left").select("vector", "root", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    found = scratch.keep(rows.join(known, "vector", "left").select("id", "root", F.when(F.col("id").isNotNull(), F.col("n_links")).alias("n_links")), "found")
    groups = found.filter("id is not null and root is not null").groupBy("root").agg(F.min("id").alias("first"))
    result = found.join(groups, "root", "left").select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("id").isNotNull(), F.coalesce("first", "id")).alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
