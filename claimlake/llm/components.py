"""Connected components of large edge lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import stored


def smallest_linked(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of a small edge list with the smallest node it is linked with."""
    nodes, ends = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = ends[: len(src)], ends[len(src) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def _contracted(edges: DataFrame) -> DataFrame:
    """Replace the edges of each record batch by a star around its smallest linked node."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, roots = smallest_linked(batch.column("src").to_numpy(), batch.column("dst").to_numpy())
            keep = nodes != roots
            yield pa.RecordBatch.from_arrays([pa.array(nodes[keep]), pa.array(roots[keep])], names=["src", "dst"])

    return edges.mapInArrow(task, "src long, dst long")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list ``src``, ``dst``; component is its smallest node.

    Each pass links every node and all its neighbours to the smallest of them, until every edge leads to the smallest
    node of its component. The number of passes grows with the logarithm of the longest path. Edges with a null end
    and loops are ignored.
    """
    current = stored(_contracted(edges.filter("src != dst")), "edges")
    while True:
        both = current.unionByName(current.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        stars = both.join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        stars = _contracted(stars.unionByName(low.select("src", F.col("low").alias("dst"))))
        following = stored(stars.distinct(), "edges")
        # A forest of stars: no node has two parents, and no parent has a parent.
        parents = following.select(F.col("dst").alias("src")).distinct()
        nodes = following.select("src").unionAll(parents)
        total, distinct = nodes.agg(F.count("src"), F.count_distinct("src")).first()
        current = following
        if total == distinct:
            break
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        parents.select(F.col("src").alias("node"), F.col("src").alias("component"))
    )
