"""Exact Jaccard join of documents on word n-grams, reported as linked components.

Two documents link when their sets of distinct word n-grams have a Jaccard similarity of at least ``percent`` per
cent. Documents with equal sets form one class, and only classes are compared:

1. A prefix of each set, rarest n-grams first, must share an n-gram with the prefix of every set similar enough.
   Rarity comes from a table of hashed counts over the whole corpus, of fixed size. Hashed bitmap signatures bound
   the overlap of two sets from above, and classes that share such an n-gram and may still link form a cluster.
2. Clusters are split by set size into bands and, when large, into blocks. In each tile, wider signatures leave fewer
   pairs, and these are decided by intersecting the sorted sets. A tile reports only the links that join parts not joined before, never all pairs.
3. A band of several blocks is compared in random blocks first, which joins nearly all near copies. What stays apart
   from the largest part is then compared with the whole band, tile by tile, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.common import binary_array, slices, stored
from claimlake.llm.components import connected_components, smallest_linked
from claimlake.llm.shingles import RARITY_SLOTS, prefix_length, rarest_first, rarity_slots, rarity_table, set_id, shingle_sets

# Least width of the signatures that are compared before documents meet, and the most classes compared so for one n-gram.
SIGNATURE_BITS = 512
SHARED_BY = 512
# Bytes of sorted sets in one tile, on average.
TILE_BYTES = 6 << 20
# Random ways in which a band of several blocks is cut before the exact comparison of what stays apart.
RANDOM_CUTS = 3

_MEMBER = "cluster long, node long, size long, hashes binary"


def _profile(docs: DataFrame, ngram: int) -> DataFrame:
    """Rows of two kinds: set size and set id per document, and each task's n-gram counts per slot."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_SLOTS, np.int64)
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), ngram)
            counts += np.bincount(rarity_slots(np.concatenate(sets)), minlength=RARITY_SLOTS)
            n = pa.array([len(s) for s in sets], pa.int64())
            ids = binary_array([set_id(s) for s in sets])
            empty = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), n, ids, empty, empty], names=names)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(used), pa.int64())] * 2
            + [pa.nulls(len(used), pa.binary()), pa.array(used), pa.array(counts[used])],
            names=names,
        )

    names = ["id", "size", "set_id", "slot", "count"]
    return docs.mapInArrow(task, "id long, size long, set_id binary, slot long, count long")


def _prefixes(docs: DataFrame, rarity: np.ndarray, ngram: int, percent: int) -> DataFrame:
    """Per document its set id and size, a bitmap signature of the set, and the n-grams of its prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, ids, sizes, maps = [], [], [], []
            for hashes in shingle_sets(batch.column("text"), ngram):
                ordered = rarest_first(hashes, shared.value)
                keys.append(ordered[: prefix_length(len(hashes), percent)].view(np.int64))
                ids.append(set_id(hashes))
                sizes.append(len(hashes))
                maps.append(_parity(hashes, _signature_width(len(hashes))).tobytes())
            offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), binary_array(ids), pa.array(sizes), binary_array(maps), lists],
                names=["id", "set_id", "size", "map", "keys"],
            )

    return docs.mapInArrow(task, "id long, set_id binary, size long, map binary, keys array<long>")


def _signature_width(size: int) -> int:
    # A bitmap much smaller than its set is full of chance and tells nothing.
    return max(SIGNATURE_BITS, 1 << int(2 * size - 1).bit_length()) if size else SIGNATURE_BITS


def _possible_links(sizes: np.ndarray, maps: list[bytes], a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """``_may_link`` for bitmaps of several widths; the wider one of two is folded to the width of the other."""
    possible = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
    widths = np.array([len(m) for m in maps])
    narrow = np.minimum(widths[a], widths[b])
    for width in np.unique(narrow[possible]):
        pairs = np.flatnonzero(possible & (narrow == width))
        used, ends = np.unique(np.concatenate([a[pairs], b[pairs]]), return_inverse=True)
        folded = np.stack(
            [np.bitwise_xor.reduce(np.frombuffer(maps[i], np.uint64).reshape(-1, width // 8)) for i in used]
        )
        possible[pairs] = _may_link(sizes[used], folded, ends[: len(pairs)], ends[len(pairs) :], percent)
    return possible


def _may_link(sizes: np.ndarray, maps: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets a and b may be similar enough, judged by their sizes and the bits in which their bitmaps differ."""
    both = sizes[a] + sizes[b]
    differing = np.bitwise_count(maps[a] ^ maps[b]).sum(1, dtype=np.int64)
    overlap = np.minimum((both - differing) // 2, np.minimum(sizes[a], sizes[b]))
    return 100 * overlap >= percent * (both - overlap)


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Links between classes that share an n-gram of their prefixes and that their signatures don't rule out."""
    by_key = Window.partitionBy("key")
    keyed = classes.select("node", F.explode("keys").alias("key"))
    shared = keyed.select(
        "node",
        F.count("*").over(by_key).alias("n"),
        F.min("node").over(by_key).alias("first"),
        F.bit_xor(F.xxhash64("node")).over(by_key).alias("key"),
    )
    # Near copies share many n-grams; those that the same classes share count as one.
    shared = stored(shared.filter("n > 1").distinct(), "shared-ngrams")
    # An n-gram that very many prefixes share is not compared in pairs: its classes simply form one cluster.
    hot = shared.filter((F.col("n") > SHARED_BY) & (F.col("node") != F.col("first")))
    groups = (
        shared.filter(F.col("n") <= SHARED_BY)
        .join(classes.select("node", "size", "map"), "node")
        .groupBy("key", "n", "first")
        .agg(F.collect_list(F.struct("node", "size", "map")).alias("m"))
        .select("m.node", "m.size", "m.map")
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            lists = batch.column("node")
            nodes, sizes = lists.flatten().to_numpy(), batch.column("size").flatten().to_numpy()
            maps = batch.column("map").flatten().to_pylist()
            members = np.diff(lists.offsets.to_numpy())
            end = np.repeat(np.cumsum(members), members)
            later = end - np.arange(len(nodes)) - 1  # members of the same group after each one
            found = []
            for part in np.array_split(np.arange(len(nodes)), 1 + int(later.sum()) // 200_000):
                a = np.repeat(part, later[part])
                b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later[part]) - later[part], later[part])
                possible = _possible_links(sizes, maps, a, b, percent)
                found.append(np.stack([nodes[a[possible]], nodes[b[possible]]]))
            src, dst = np.concatenate(found, 1)
            ends, roots = smallest_linked(src, dst)
            yield pa.RecordBatch.from_arrays([pa.array(ends), pa.array(roots)], names=["src", "dst"])

    return groups.mapInArrow(task, "src long, dst long").unionByName(
        hot.select(F.col("node").alias("src"), F.col("first").alias("dst"))
    )


def _members(docs: DataFrame, ngram: int) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), ngram)
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("cluster"), batch.column("id"), sizes, binary_array([s.tobytes() for s in sets])],
                names=["cluster", "node", "size", "hashes"],
            )

    return docs.mapInArrow(task, _MEMBER)


def _parity(hashes: np.ndarray, width: int) -> np.ndarray:
    """A bitmap whose bit b tells whether an odd number of elements hash to b.

    Two bitmaps differ in at most as many bits as the sets differ in elements.
    """
    bits = np.bincount((hashes & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    # As wide as the largest set of the tile, since a fuller bitmap tells less.
    width = max(64, 1 << int(np.ceil(np.log2(max(map(len, sets)) + 1))))
    return np.stack([_parity(hashes, width) for hashes in sets])


def tile_links(
    sets: list[np.ndarray], labels: np.ndarray, percent: int, left: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links that join sets of different labels, until no further link would join anything.

    ``left`` marks the sets to compare with all others; by default every set is.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, labels = [sets[i] for i in order], labels[order].copy()
    sizes = np.array([len(s) for s in sets])
    maps, links = _bitmaps(sets), []
    left = np.ones(len(sets), bool) if left is None else left[order]
    limit = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i in range(len(sets)):
        to = np.arange(i + 1, limit[i])
        to = to[(labels[to] != labels[i]) & (left[i] | left[to])]
        if not len(to):
            continue
        to = to[_may_link(sizes, maps, to, np.full(len(to), i), percent)]
        while len(to):
            j, to = to[0], to[1:]
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * overlap >= percent * (len(sets[i]) + len(sets[j]) - overlap):
                links.append((int(order[i]), int(order[j])))
                labels[labels == labels[j]] = labels[i]
                to = to[labels[to] != labels[i]]
    return links


def _link_tiles(tiles: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links found in each group of ``tiles``; columns node, size, hashes, label, left."""

    def task(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        sets = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
        links = tile_links(sets, table["label"].to_numpy(), percent, table["left"].to_numpy())
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"src": nodes[pairs[:, 0]], "dst": nodes[pairs[:, 1]]})

    return tiles.groupBy(*keys).applyInArrow(task, "src long, dst long")


def _verified_links(members: DataFrame, percent: int, tile_bytes: int) -> DataFrame:
    # Linked sets lie in one band or in neighbouring ones; each set also visits the next band.
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100 / percent)) + 1e-9)
    banded = members.withColumn("band", F.explode(F.array(band, band + 1)))
    blocks = banded.groupBy("cluster", "band").agg(F.ceil(F.sum("size") * 8 / tile_bytes).alias("blocks"))
    banded = stored(banded.join(blocks, ["cluster", "band"]), "ngram-bands")

    cuts = F.when(F.col("blocks") > 1, F.sequence(F.lit(1), F.lit(RANDOM_CUTS))).otherwise(F.array(F.lit(1)))
    tiles = banded.withColumn("cut", F.explode(cuts)).select(
        "*",
        F.pmod(F.xxhash64("node", "cut"), F.col("blocks")).alias("block"),
        F.col("node").alias("label"),
        F.lit(True).alias("left"),
    )
    links = stored(_link_tiles(tiles, ["cluster", "band", "cut", "block"], percent), "ngram-links")
    large = banded.filter("blocks > 1")
    if large.isEmpty():
        return links

    labelled = large.join(connected_components(links), "node", "left").withColumn(
        "label", F.coalesce("component", "node")
    )
    parts = labelled.groupBy("cluster", "band", "label").agg(F.count("*").alias("n"))
    main = parts.groupBy("cluster", "band").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    labelled = stored(labelled.join(main, ["cluster", "band"]).drop("component"), "ngram-parts")
    apart = labelled.filter(F.col("label") != F.col("main"))
    sides = apart.groupBy("cluster", "band").agg(F.ceil(F.sum("size") * 8 / tile_bytes).alias("sides"))
    side = F.pmod(F.xxhash64("node"), F.col("sides"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    whole = labelled.join(sides, ["cluster", "band"])
    rest = (
        whole.withColumn("side", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
        .withColumn("block", block)
        .withColumn("left", F.lit(False))
        .unionByName(
            whole.filter(F.col("label") != F.col("main"))
            .withColumn("side", side)
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("left", F.lit(True))
        )
    )
    return stored(links.unionByName(_link_tiles(rest, ["cluster", "band", "side", "block"], percent)), "ngram-all-links")


def ngram_jaccard_join(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ngram: int = 5,
    percent: int = 80,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles (size of its n-gram set) and component_id.

    component_id is the smallest id reachable by links, the document itself included. Texts with fewer than ``ngram``
    words are one n-gram; null, empty and blank texts have none and link with nothing. Rows with a repeated id count
    as one document; a row with a null id links others but gets no component of its own. An empty table gives an
    empty result, and other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profile = stored(_profile(texts, ngram), "ngram-profile")
    rarity = rarity_table(profile.filter("slot is not null"))
    rows = profile.filter("slot is null").select("id", "size", "set_id")

    first = F.first(F.struct("size", "map", "keys")).alias("first")
    classes = _prefixes(texts, rarity, ngram, percent).filter("id is not null and size > 0").groupBy("set_id")
    classes = stored(classes.agg(F.min("id").alias("node"), first).select("node", "first.*"), "ngram-classes")
    clusters = connected_components(_candidates(classes, percent))

    members = _members(
        texts.join(clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster")), "id"), ngram
    )
    links = _verified_links(members.filter("size > 0"), percent, tile_bytes)
    components = connected_components(links)
    names = rows.groupBy("set_id").agg(F.min("id").alias("node")).join(components, "node", "left")
    linked = rows.join(names, "set_id", "left")
    component = F.when(F.col("size") == 0, F.col("id")).otherwise(F.coalesce("component", "node"))
    return linked.select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
    )

