"""Near-duplicate vectors through a neighbour graph refined by NN-descent.

Every vector keeps a list of its nearest neighbours found so far. Neighbours of neighbours are likely neighbours, so each
round compares the members of every vector's neighbourhood with each other and keeps the best. The first lists come
from cells of random hyperplanes. A sample of vectors compared with all others audits the result, in which every group
of near copies counts the same, whatever its size; where links are too rare for a sample, new hyperplanes audit it by how
many of the links they find were known. While too many links are missing, lists grow, new hyperplanes are
drawn and the rounds go on.

Vectors linked at the threshold form components. A list may be too short for all links of a vector, so within each
component all vectors are compared once more, tile by tile, which counts every link.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.llm.common import binary_array, share_below, stored
from claimlake.llm.components import connected_components

NEIGHBOURS = 10
ROUNDS = 2
# Hyperplane tables drawn at a time, and about how many vectors share a cell. A pair far from all other vectors is found
# only in a cell that it shares: among 50,000 vectors, 16 tables miss 1 in 200 pairs with a cosine of 0.95.
TABLES = 16
CELL = 24
# Members of a neighbourhood or component compared in one piece.
TILE = 128
COMPONENT_TILE = 512
# Vectors audited at first, and at most where these belong to too few groups of near copies.
AUDITED = 4000
MOST_AUDITED = 32000
LEAST_GROUPS = 100
# Audited vectors that are compared at a time.
AUDIT_TILE = 1000
LEAST_RECALL = 0.97


def _unit(vectors: list[bytes], kind: str) -> np.ndarray:
    rows = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _packed(vectors: DataFrame, kind: str) -> DataFrame:
    """Each vector as bytes; null where it is null, empty, zero, or holds a null or non-finite component."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch.column("vector"):
                row = np.array([], kind)
                if vector.is_valid and vector.values.null_count == 0:
                    row = vector.values.to_numpy(zero_copy_only=False).astype(kind) + 0  # -0.0 becomes 0.0
                norm = np.linalg.norm(row.astype(np.float64))
                packed.append(row.tobytes() if 0 < norm < np.inf else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), binary_array(packed)], names=["id", "vector"])

    return vectors.mapInArrow(task, "id long, vector binary")


def _cells(nodes: DataFrame, count: int, draw: int, kind: str) -> DataFrame:
    bits = max(1, int(np.log2(max(count, 2) / CELL)) + 1)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            # Lengths may differ; only vectors of one length are comparable, so each length has cells of its own.
            vectors, ids = batch.column("vector").to_pylist(), batch.column("node").to_numpy()
            lengths = np.array([len(v) for v in vectors])
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                unit = _unit([vectors[i] for i in own], kind)
                planes = np.random.default_rng([int(length), draw]).standard_normal((unit.shape[1], TABLES * bits))
                sides = (unit @ planes > 0).reshape(len(own), TABLES, bits)
                codes = (sides * (1 << np.arange(bits))).sum(2) + (np.arange(TABLES) << bits)
                codes = codes * 65536 + length % 65536
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes.ravel()), pa.array(np.repeat(ids[own], TABLES))], names=["center", "member"]
                )

    return nodes.select("node", "vector").mapInArrow(task, "center long, member long")


def _compared(groups: DataFrame, nodes: DataFrame, worst: DataFrame | None, keep: int, kind: str) -> DataFrame:
    """Compare the members of each center; each member's ``keep`` best partners that improve its list."""
    size = F.count("*").over(Window.partitionBy("center"))
    # A center with many members is compared in random pieces.
    piece = F.pmod(F.xxhash64("member", F.lit(keep)), F.ceil(size / TILE))
    groups = groups.distinct().withColumn("piece", piece)
    known = nodes.select(F.col("node").alias("member"), "vector")
    if worst is not None:
        known = known.join(worst.withColumnRenamed("node", "member"), "member", "left")
    else:
        known = known.withColumn("worst", F.lit(-1.0))
    sets = (
        groups.join(known, "member")
        .groupBy("center", "piece")
        .agg(F.collect_list(F.struct("member", F.coalesce("worst", F.lit(-1.0)).alias("worst"), "vector")).alias("m"))
        .filter(F.size("m") > 1)
        .select("m.member", "m.worst", "m.vector")
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                ids = batch.column("member")[row].values.to_numpy()
                limits = batch.column("worst")[row].values.to_numpy()
                vectors = batch.column("vector")[row].values.to_pylist()
                if len(set(map(len, vectors))) > 1:
                    raise ValueError("vectors of different lengths were compared")
                unit = _unit(vectors, kind)
                similar = unit @ unit.T
                np.fill_diagonal(similar, -2)
                top = np.argsort(-similar, axis=1)[:, :keep]
                value = np.take_along_axis(similar, top, 1)
                a, b = np.nonzero(value > limits[:, None])
                found.append((ids[a], ids[top[a, b]], value[a, b]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)],
                    names=["node", "neighbour", "similarity"],
                )

    return sets.mapInArrow(task, "node long, neighbour long, similarity double")


def _best(pairs: DataFrame, keep: int) -> DataFrame:
    # One neighbour may have been found several times, with similarities that differ in their last digits.
    once = pairs.groupBy("node", "neighbour").agg(F.max("similarity").alias("similarity"))
    order = Window.partitionBy("node").orderBy(F.desc("similarity"), "neighbour")
    return once.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= keep).drop("place")


def _refined(lists: DataFrame, nodes: DataFrame, keep: int, kind: str) -> DataFrame:
    """One round: compare each vector's neighbours, and the vectors that have it as a neighbour, with each other."""
    ahead = lists.select(F.col("node").alias("center"), F.col("neighbour").alias("member"))
    back = lists.select(F.col("neighbour").alias("center"), F.col("node").alias("member"))
    full = lists.groupBy("node").agg(
        F.when(F.count("*") >= keep, F.min("similarity")).otherwise(-1.0).alias("worst")
    )
    found = _compared(ahead.unionByName(back), nodes, full, 4, kind)
    return stored(_best(lists.unionByName(found), keep), "neighbours")


def found_share(nodes: DataFrame, components: DataFrame, count: int, threshold: float, kind: str) -> float | None:
    """The share of links that lie within components, from a sample of vectors compared with all.

    A vector with n links counts as 1 / (n + 1), so each group of near copies counts about the same. The sample grows
    until it stands for enough groups; None if links are so rare that the largest sample does not.
    """
    known = components.select("node", "component")
    placed = nodes.select("node", "vector").join(known, "node", "left")
    placed = placed.select("node", "vector", F.coalesce("component", "node").alias("component"))
    audited = AUDITED
    while True:
        share, groups = _audit(placed, audited / max(count, 1), threshold, kind)
        if groups >= LEAST_GROUPS or audited >= count:
            return 1.0 if share is None else share
        if audited >= MOST_AUDITED:
            return None
        audited = MOST_AUDITED


def known_share(found: DataFrame, components: DataFrame, threshold: float) -> float:
    """The share of the links in ``found`` that lie within components; 1 if it holds none.

    Where links are rare, a new draw of hyperplanes finds more of them than a sample of vectors would. The draw knows
    nothing of earlier ones, so what it finds was missed before about as often as any other link. Vectors count as in
    ``found_share``.
    """
    links = found.filter(F.col("similarity") >= threshold).select("node", "neighbour").distinct()
    of = lambda end: components.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))
    placed = links.join(of("node"), "node", "left").join(of("neighbour"), "neighbour", "left")
    known = F.coalesce(F.col("node_component") == F.col("neighbour_component"), F.lit(False))
    counted = placed.groupBy("node").agg(F.count("*").alias("links"), F.count_if(known).alias("known"))
    weight = 1 / (F.col("links") + 1)
    share = counted.agg(F.sum(weight * F.col("known") / F.col("links")) / F.sum(weight)).first()[0]
    return 1.0 if share is None else share


def _audit(placed: DataFrame, part: float, threshold: float, kind: str) -> tuple[float | None, float]:
    """Found share of the links of a random part of the vectors, None without links, and how many groups they stand for."""
    sample = placed.filter(share_below(F.col("node"), F.lit(part))).toArrow()
    by_length: dict[int, list[int]] = {}
    for i, vector in enumerate(sample["vector"]):
        by_length.setdefault(len(vector.as_py()), []).append(i)
    asked = [
        (length, sample.take(own[i : i + AUDIT_TILE]).combine_chunks())
        for length, own in by_length.items()
        for i in range(0, len(own), AUDIT_TILE)
    ]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids = batch.column("vector").to_pylist(), batch.column("node").to_numpy()
            of, lengths = batch.column("component").to_numpy(), np.array([len(v) for v in vectors])
            units = {n: _unit([vectors[i] for i in np.flatnonzero(lengths == n)], kind) for n in np.unique(lengths)}
            for length, queries in asked:
                if length not in units:
                    continue
                own = lengths == length
                nodes, components = queries["node"].to_numpy(), queries["component"].to_numpy()
                linked = _unit(queries["vector"].to_pylist(), kind) @ units[length].T >= threshold
                linked &= nodes[:, None] != ids[own]
                found = linked & (components[:, None] == of[own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes), pa.array(linked.sum(1)), pa.array(found.sum(1))], names=["node", "links", "found"]
                )

    links = placed.mapInArrow(task, "node long, links long, found long")
    links = links.groupBy("node").agg(F.sum("links").alias("links"), F.sum("found").alias("found")).filter("links > 0")
    weight = 1 / (F.col("links") + 1)
    share, groups = links.agg(F.sum(weight * F.col("found") / F.col("links")) / F.sum(weight), F.sum(weight)).first()
    return share, groups or 0.0


def _links_within(nodes: DataFrame, components: DataFrame, threshold: float, kind: str) -> DataFrame:
    """Compare all vectors of each component in tiles: per node, how many vectors it links with, copies counted."""
    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / COMPONENT_TILE).alias("parts"))
    tiles = (
        components.join(sizes, "component")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .join(nodes, "node")
        .groupBy("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list(F.struct("node", "weight", "own", "vector")).alias("m"))
        .select("low", "high", "m.node", "m.weight", "m.own", "m.vector")
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, weights, own = (batch.column(c)[row].values.to_numpy() for c in ("node", "weight", "own"))
                unit = _unit(batch.column("vector")[row].values.to_pylist(), kind)
                linked = unit @ unit.T >= threshold
                np.fill_diagonal(linked, False)
                if batch.column("low")[row] != batch.column("high")[row]:
                    linked &= own[:, None] != own  # pairs of one part are counted in that part's own tile
                links = (linked * weights).sum(1)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], names=["node", "links"])

    return tiles.mapInArrow(task, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Per row of ``vectors``: vec_id, n_links, component_id and kept.

    Two vectors link when their cosine is at least ``threshold``. n_links counts the other vectors linked directly,
    component_id is the smallest id reachable by links, the vector itself included, and kept marks the vector that has
    that id. Vectors that are null, empty, zero, or hold a null or non-finite component link with nothing, as do
    vectors of different lengths with each other. Rows with a repeated id count as one vector each in n_links. A row
    with a null id has no component. Other columns are not read.
    """
    element = vectors.schema[vector_col].dataType.elementType
    kind = "<f4" if isinstance(element, T.FloatType) else "<f8"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    packed = stored(_packed(rows, kind), "vectors")
    # Equal vectors are one node of the graph.
    nodes = packed.filter("vector is not null and id is not null").groupBy("vector")
    nodes = stored(nodes.agg(F.min("id").alias("node"), F.count("*").alias("weight")), "vector-nodes")
    count = nodes.count()

    lists, components, rare = None, None, False
    for draw in itertools.count():
        found = _compared(_cells(nodes, count, draw, kind), nodes, None, neighbours, kind)
        share = None
        if rare:
            found = stored(found, "neighbours")
            share = known_share(found, components, threshold)
        lists = stored(_best(found if lists is None else lists.unionByName(found), neighbours), "neighbours")
        for _ in range(ROUNDS):
            lists = _refined(lists, nodes, neighbours, kind)
        near = lists.filter(F.col("similarity") >= threshold)
        components = connected_components(near.select(F.col("node").alias("src"), F.col("neighbour").alias("dst")))
        if neighbours >= count:
            break
        if not rare:
            share = found_share(nodes, components, count, threshold, kind)
            rare = share is None
        if share is None:
            continue  # the next draw tells
        if share >= LEAST_RECALL:
            break
        neighbours *= 2

    links = _links_within(nodes, components, threshold, kind)
    found = nodes.join(components, "node", "left").join(links, "node", "left")
    found = found.select("vector", "weight", F.coalesce("component", "node").alias("component"), "links")
    joined = packed.join(found, "vector", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return joined.select(
        F.col("id").alias("vec_id"),
        F.coalesce(F.col("links") + F.col("weight") - 1, F.col("weight") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
