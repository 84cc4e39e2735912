"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

A line's tokens are its distinct word n-grams; a line with fewer words is one token as a whole. Two lines match when
their token sets have a Jaccard similarity of at least ``percent`` per cent; of matching lines, all that have an earlier
match go. Earlier means a smaller document id or, within a document, a smaller line number.

1. Lines with equal token sets need no comparison: all but the first go.
2. The first ones are joined on their prefixes: with tokens in order of rarity, matching lines share one of their first
   few. Sets too small to match any but an equal set are left out.
3. Among the lines that share a token, the tokens left from there on bound the overlap, which leaves out most pairs; the
   token sets decide the rest. Large groups are cut into blocks; lines without a match in their own block are then
   compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.common import binary_array, slices, stored
from claimlake.llm.hashing import mix
from claimlake.llm.shingles import (
    RARITY_SLOTS,
    prefix_length,
    rarity_order,
    rarity_ranks,
    rarity_slots,
    rarity_table,
    shingle_table,
)

# Lines that share a token and are compared in one piece, about.
BLOCK_LINES = 1000
# Lines that a task remembers to have given, about.
SEEN_LINES = 1 << 19
# Bits of the filter that keeps lines without candidates out of the second half of the work.
FILTER_BITS = 1 << 20
# Turns a token into a second, independent one for the other half of a set's name.
_TWIN = np.uint64(0x5851F42D4C957F2D)


class _Lines:
    """The lines of a slice of texts: row and number of each, and the token sets of its distinct lines."""

    def __init__(self, texts: pa.Array, ngram: int):
        split = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        self.row = np.repeat(np.arange(len(counts)), counts)
        self.number = np.arange(len(self.row)) - np.repeat(np.cumsum(counts) - counts, counts)
        distinct = split.flatten().dictionary_encode()
        self.distinct = distinct.indices.to_numpy()
        # All token sets one after another; that of distinct line i is tokens[starts[i] : starts[i] + sizes[i]].
        self.tokens, self.sizes = shingle_table(distinct.dictionary, ngram)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def names(self) -> tuple[np.ndarray, np.ndarray]:
        """Two independent 64-bit hashes of each token set."""
        return self.nodes(), self._sums(self.tokens ^ _TWIN)

    def nodes(self) -> np.ndarray:
        """The first of the two hashes, by which the steps after the first know a token set."""
        return self._sums(self.tokens)

    def _sums(self, tokens: np.ndarray) -> np.ndarray:
        total = np.append(np.uint64(0), np.cumsum(mix(tokens), dtype=np.uint64))
        return mix(total[self.starts + self.sizes] - total[self.starts]).view(np.int64)

    def chosen(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the given distinct lines, one line after another, and the place in ``lines`` of each."""
        sizes = self.sizes[lines]
        of = np.repeat(np.arange(len(lines)), sizes)
        return self.tokens[np.arange(len(of)) + np.repeat(self.starts[lines] - np.cumsum(sizes) + sizes, sizes)], of


def _profile(docs: DataFrame, ngram: int) -> DataFrame:
    """Rows of two kinds: each line that has tokens, and each task's token counts per slot."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_SLOTS, np.int64)
        for batch in slices(batches, "text"):
            lines = _Lines(batch.column("text"), ngram)
            counts += np.bincount(rarity_slots(lines.tokens), minlength=RARITY_SLOTS)
            full = np.flatnonzero(lines.sizes[lines.distinct])
            sets = [pa.array(name[lines.distinct[full]]) for name in lines.names()]
            places = [batch.column("id").take(pa.array(lines.row[full])), pa.array(lines.number[full])]
            nothing = pa.nulls(len(full), pa.int64())
            yield pa.RecordBatch.from_arrays([*places, *sets, nothing, nothing], names=names)
        used = np.flatnonzero(counts)
        nothing = [pa.nulls(len(used), pa.int64())] * 4
        yield pa.RecordBatch.from_arrays([*nothing, pa.array(used), pa.array(counts[used])], names=names)

    names = ["id", "line", "node", "twin", "slot", "count"]
    return docs.mapInArrow(task, ", ".join(f"{name} long" for name in names))


def _prefixes(docs: DataFrame, rarity: np.ndarray, ngram: int, percent: int) -> DataFrame:
    """(key, node, rest): the tokens in the prefix of each token set, and how many tokens it has from there on.

    A task gives a set that it meets again only once in a while, so that a very frequent line has few rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rarity_ranks(rarity))
    # A smaller set reaches the similarity with equal sets only.
    least = -(-percent // (100 - percent)) if percent < 100 else np.iinfo(np.int64).max

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.int64)
        for batch in slices(batches, "text"):
            lines = _Lines(batch.column("text"), ngram)
            nodes = lines.nodes()
            known = seen[np.minimum(np.searchsorted(seen, nodes), len(seen) - 1)] == nodes if len(seen) else False
            wanted = np.flatnonzero((lines.sizes >= max(least, 1)) & ~np.asarray(known))
            seen = np.sort(np.append(seen if len(seen) < SEEN_LINES else seen[:0], nodes[wanted]))
            tokens, of = lines.chosen(wanted)
            tokens = tokens[rarity_order(tokens, of, shared.value)]
            sizes = lines.sizes[wanted]
            rest = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(tokens))
            first = sizes[of] - rest < prefix_length(sizes, percent)[of]
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens[first].view(np.int64)), pa.array(nodes[wanted][of[first]]), pa.array(rest[first])],
                names=["key", "node", "rest"],
            )

    return docs.mapInArrow(task, "key long, node long, rest long")


def _filter_slots(nodes: np.ndarray) -> np.ndarray:
    return (mix(nodes.view(np.uint64)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _node_filter(lines: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has a bit for every node in ``lines``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            bits[_filter_slots(batch.column("node").to_numpy())] = True
        words = np.packbits(bits).view(np.int64)
        used = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(words[used])], names=["place", "word"])

    words = np.zeros(FILTER_BITS // 64, np.int64)
    parts = lines.select("node").mapInArrow(task, "place long, word long")
    for place, word in parts.groupBy("place").agg(F.bit_or("word")).collect():
        words[place] = word
    return np.unpackbits(words.view(np.uint8)).astype(bool)


def _tokens(docs: DataFrame, wanted: np.ndarray, ngram: int) -> DataFrame:
    """Token sets of the lines whose node is in the filter ``wanted``."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in slices(batches, "text"):
            lines = _Lines(batch.column("text"), ngram)
            nodes = lines.nodes()
            kept = np.flatnonzero(bits[_filter_slots(nodes)] & (lines.sizes > 0))
            tokens, _ = lines.chosen(kept)
            sets = np.split(tokens, np.cumsum(lines.sizes[kept])[:-1]) if len(kept) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[kept]), binary_array([t.tobytes() for t in sets])], names=["node", "tokens"]
            )

    return docs.mapInArrow(task, "node long, tokens binary")


def with_earlier_match(sets: list[np.ndarray], rest: np.ndarray, percent: int, asked: np.ndarray) -> np.ndarray:
    """For each set marked in ``asked``, whether a set before it matches it.

    All sets share a token, and ``rest`` says how many tokens each has from there on. Pairs that share an earlier token
    too may be left out; they are found where that one is looked at.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.zeros(len(distinct), np.int64)
    found = np.zeros(len(sets), bool)
    for i in np.flatnonzero(asked[1:]) + 1:
        needed = -(-percent * (sizes[:i] + sizes[i]) // (100 + percent))
        possible = np.minimum(rest[:i], rest[i]) >= needed
        if possible.any():
            mine = tokens[starts[i] : starts[i] + sizes[i]]
            own[mine] = 1
            found[i] = (possible & (np.add.reduceat(own[tokens[: starts[i]]], starts[:i]) >= needed)).any()
            own[mine] = 0
    return found


def _matched(tiles: DataFrame, percent: int) -> DataFrame:
    """Nodes with an earlier match in their group; each row of ``tiles`` is the list ``m`` of a group's lines."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for row in range(batch.num_rows):
                nodes, rest, asked = (
                    batch.column(name)[row].values.to_numpy(zero_copy_only=False) for name in ("node", "rest", "asked")
                )
                sets = [np.frombuffer(t, np.uint64) for t in batch.column("tokens")[row].as_py()]
                found.append(nodes[with_earlier_match(sets, rest, percent, asked)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], names=["node"])

    rows = tiles.select(F.array_sort("m").alias("m")).select("m.node", "m.rest", "m.asked", "m.tokens")
    return rows.mapInArrow(task, "node long").distinct()


def _near_repeats(members: DataFrame, percent: int, block_lines: int) -> DataFrame:
    """Nodes that match an earlier one; ``members`` has key, blocks (pieces to cut the key's lines into) and the line."""
    members = stored(members, "similar-lines")
    # A line that meets itself comes first where it is asked about, so it isn't its own earlier match.
    packed = F.collect_list(F.struct("id", "line", (~F.col("asked")).alias("other"), "asked", "node", "rest", "tokens")).alias("m")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    first = members.withColumn("asked", F.lit(True)).groupBy("key", "blocks", block.alias("block")).agg(packed)
    matched = stored(_matched(first, percent), "matched-lines")
    large = members.filter("blocks > 1")
    if large.isEmpty():
        return matched
    # Lines without a match yet meet every block of their key.
    open_ = large.join(matched, "node", "left_anti")
    sides = open_.groupBy("key").agg(F.ceil(F.count("*") / block_lines).alias("sides"))
    side = F.pmod(F.xxhash64("node", F.lit(1)), F.col("sides"))
    asked = open_.join(sides, "key").select(
        "*", side.alias("side"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asked")
    )
    others = large.join(sides, "key").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("side"), block.alias("block"), F.lit(False).alias("asked")
    )
    rest = asked.unionByName(others).groupBy("key", "side", "block").agg(packed)
    return matched.unionByName(_matched(rest, percent)).distinct()


def remove_similar_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ngram: int = 5,
    percent: int = 80,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """``docs`` without the lines that match an earlier one; adds n_lines (before) and removed_lines.

    Lines end at line feeds. Lines with fewer than ``ngram`` words match only lines of the same words, and lines without
    words always stay. So do documents that lose all their lines, with an empty text. Null texts stay null and have no lines. Documents with a
    null id are neither compared nor changed; rows with a repeated id count as one document. Columns named n_lines or
    removed_lines are replaced; all others are kept.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "removed_lines")]
    docs = docs.select(*[docs[c] for c in columns])
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    profile = stored(_profile(texts, ngram), "line-profile")
    rarity = rarity_table(profile.filter("slot is not null"))
    lines = profile.filter("slot is null").select("id", "line", "node", "twin")
    firsts = stored(lines.groupBy("node", "twin").agg(F.min(F.struct("id", "line")).alias("first")), "first-lines")

    # All rows of a token meet in one shuffle; tokens that only one line has go before anything is stored.
    keyed = _prefixes(texts, rarity, ngram, percent).repartition("key").groupBy("key", "node").agg(F.max("rest").alias("rest"))
    same_key = Window.partitionBy("key")
    # Near copies share many tokens. Those that the same lines share count as one key, with the most tokens left.
    group = keyed.select(
        "node", "rest", F.count("*").over(same_key).alias("n"), F.bit_xor(F.xxhash64("node")).over(same_key).alias("key")
    ).filter("n > 1")
    shared = group.groupBy("key", F.ceil(F.col("n") / block_lines).alias("blocks"), "node").agg(F.max("rest").alias("rest"))
    shared = stored(shared, "shared-prefixes")
    tokens = _tokens(texts, _node_filter(shared), ngram).groupBy("node").agg(F.first("tokens").alias("tokens"))
    members = shared.join(tokens, "node").join(firsts.select("node", "first.*"), "node")
    near = _near_repeats(members, percent, block_lines).withColumn("near", F.lit(True))

    kept = firsts.join(near, "node", "left")
    again = lines.join(kept, ["node", "twin"]).filter(
        F.col("near").isNotNull() | (F.struct("id", "line") != F.col("first"))
    )
    removed = again.groupBy("id").agg(F.collect_set("line").alias("_removed"))

    text = docs[text_col]
    split = F.split(text, "\n", -1)
    left = F.filter(split, lambda _, i: ~F.array_contains(removed["_removed"], i.cast("long")))
    joined = docs.join(removed, docs[id_col].cast("long") == removed["id"], "left")
    return joined.select(
        *[
            F.when(removed["_removed"].isNull(), text).otherwise(F.array_join(left, "\n")).alias(c)
            if c == text_col
            else docs[c]
            for c in columns
        ],
        F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(removed["_removed"]), F.lit(0)).cast("long").alias("removed_lines"),
    )

