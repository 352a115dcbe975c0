"""Connected components of a graph given by its edges, as Spark joins and aggregations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tapline.llm.scratch import Scratch

EDGES = "node long, root long"


def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the edges of each batch: every node with the least node it is linked to there."""
    for batch in batches:
        ends = np.stack([batch.column(i).to_numpy() for i in (0, 1)])
        nodes, index = np.unique(ends, return_inverse=True)
        parent = list(range(len(nodes)))

        def find(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        for a, b in index.reshape(2, -1).T.tolist():
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
        roots = nodes[[find(x) for x in range(len(nodes))]]
        moved = roots != nodes
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(roots[moved])], names=["node", "root"])


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Each linked node other than a component's least one, with that least node as ``root``.

    ``edges`` has the long columns ``node`` and ``root`` in any order and
    number of repeats.  Each pass contracts edges by union-find within tasks,
    then links every node's neighbours to the least of them.  A pass that
    leaves only stars ends it, after a number of passes that grows with the
    logarithm of the longest chain.  No node's neighbours are gathered in one
    place: their least is an aggregation, and joins on a hot node can be split.
    """
    at = 0
    stars = scratch.keep(edges.select("node", "root").mapInArrow(forest, EDGES).distinct(), f"{name}-{at}")
    while True:
        # A star forest: no root is itself a node below another root, and each node has one root.
        ends = stars.groupBy("node").agg(F.min("root").alias("least"), F.count("*").alias("roots"))
        loose = ends.filter("roots > 1").select("node").unionByName(
            stars.select(F.col("root").alias("node")).join(ends.select("node"), "node", "left_semi")
        )
        if loose.isEmpty():
            return stars
        # A node's roots, and the node itself, move below the least of them.
        pairs = F.array(F.struct("node", "least"), F.struct(F.col("root").alias("node"), "least"))
        small = stars.join(ends, "node").select(F.inline(pairs)).filter("node != least").distinct()
        # What hangs below a node that has a root of its own moves to that root.
        up = small.groupBy(F.col("node").alias("least")).agg(F.min("least").alias("top"))
        large = small.join(up, "least", "left").select("node", F.coalesce("top", "least").alias("root"))
        stars = scratch.keep(large.mapInArrow(forest, EDGES).distinct(), f"{name}-{at + 1}")
        scratch.drop(f"{name}-{at}")
        at += 1
