"""The trie of conversation prefixes, found by peeling turns off the ends of conversations.

A node is a distinct sequence of first turns; the root is the empty one. Conversations are peeled from their last turn
up: the turn is stripped, and what was gathered for the node it leaves is added to the node of the turns that remain, to
which the conversations that end there belong too. A node is finished once no other conversation can reach it.

1. Each conversation becomes a path, the digests of its turns in order. Equal conversations are one path.
2. Paths are range-sorted, so that those with common first turns are neighbours, and each task peels its own run of them
   down to the turns shared with the next path. It holds one path at a time, however many conversations share a prefix.
3. Nodes at the edges of a run may go on in the next one. They are peeled again as paths of their own, in ever fewer
   runs, until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import join_spread, stored

# Bytes of the digest of a turn.
DIGEST = 16
# Each round of peeling has this many times fewer runs than the one before.
FEWER_RUNS = 64
# Text of a list of ids that is hashed in one piece, about.
CHUNK_IDS = 1 << 10

ROOT = hashlib.md5(b"").digest()
# What is known of the nodes on a path from depth ``first`` on; conv_id is null where nothing is.
_GATHERED = ("conversations", "smallest", "children", "leaves", "saved")


class _Node:
    """A node on the path that is being peeled, with what its finished children and its own conversations add up to."""

    __slots__ = ("turn", "length", "key", "edge", *_GATHERED)

    def __init__(self, turn: bytes, length: int, key: bytes, edge: bool):
        self.turn, self.length, self.key, self.edge = turn, length, key, edge
        self.conversations = self.children = self.leaves = self.saved = 0
        self.smallest = None

    def add(self, conversations: int, smallest: int | None, children: int, leaves: int, saved: int) -> None:
        self.conversations += conversations
        self.children += children
        self.leaves += leaves
        self.saved += saved
        if smallest is not None:
            self.smallest = smallest if self.smallest is None else min(self.smallest, smallest)


class Peeler:
    """Peels a sorted run of paths. ``finished`` and ``open`` collect nodes and what is left of the run's edges.

    With ``whole``, the run has no neighbours and every node gets finished.
    """

    def __init__(self, whole: bool):
        self.whole = whole
        self.path: list[_Node] = []
        self.finished: list[tuple] = []
        self.open: list[tuple] = []

    def add(self, turns: bytes, lengths: list[int], first: int, gathered: list[tuple]) -> None:
        """Take the next path; ``gathered`` has one entry for each of its nodes from depth ``first`` on."""
        digests = [b"", *(turns[i : i + DIGEST] for i in range(0, len(turns), DIGEST))]
        common = 0
        while common < min(len(self.path), len(digests)) and self.path[common].turn == digests[common]:
            common += 1
        edge = not self.path and not self.whole
        self._strip(common)
        for depth in range(common, len(digests)):
            key = hashlib.md5(self.path[-1].key + digests[depth]).digest() if depth else ROOT
            self.path.append(_Node(digests[depth], lengths[depth - 1] if depth else 0, key, edge))
        for node, values in zip(self.path[first:], gathered, strict=True):
            node.add(*values)

    def _strip(self, depth: int) -> None:
        """Peel the current path down to its first ``depth`` nodes."""
        edge = next((i for i in range(len(self.path), depth, -1) if self.path[i - 1].edge), depth)
        while len(self.path) > edge:
            node = self.path.pop()
            leaves = node.leaves + (node.children == 0)
            saved = node.saved + (node.conversations - 1) * node.length
            parent = self.path[-1] if self.path else None
            self.finished.append(
                (node.key, parent and parent.key, node.smallest, len(self.path), node.conversations, node.children, leaves, saved)
            )
            if parent:
                parent.add(node.conversations, node.smallest, 1, leaves, saved)
        if len(self.path) > depth:
            self._leave_open(depth)

    def _leave_open(self, first: int) -> None:
        """Hand the nodes from depth ``first`` on to the next round."""
        gathered = [tuple(getattr(node, name) for name in _GATHERED) for node in self.path[first:]]
        turns = b"".join(node.turn for node in self.path)
        self.open.append((turns, [node.length for node in self.path[1:]], first, gathered))
        del self.path[first:]

    def end(self) -> None:
        if self.whole:
            self._strip(0)
        elif self.path:
            self._leave_open(0)


_GATHERED_TYPE = pa.struct([(name, pa.int64()) for name in _GATHERED])
_PATH_TYPES = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.list_(_GATHERED_TYPE)]
_NODE_TYPES = [pa.binary(), pa.binary(), *[pa.int64()] * 6]
_PATH = ("turns", "lengths", "first", "gathered")
_NODE = ("node", "parent", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")
_SCHEMA = (
    "turns binary, lengths array<long>, first long, "
    "gathered array<struct<conversations: long, smallest: long, children: long, leaves: long, saved: long>>, "
    "node binary, parent binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
)


def _peeled(paths: DataFrame, runs: int | None) -> DataFrame:
    """Finished nodes, and in other rows the paths that are still open; Spark chooses the number of runs if it is None."""

    def record(open_: list[tuple], finished: list[tuple]) -> pa.RecordBatch:
        as_dicts = [(*row[:3], [dict(zip(_GATHERED, values, strict=True)) for values in row[3]]) for row in open_]
        columns = [
            pa.concat_arrays([pa.array([r[i] for r in as_dicts], kind), pa.nulls(len(finished), kind)])
            for i, kind in enumerate(_PATH_TYPES)
        ]
        columns += [
            pa.concat_arrays([pa.nulls(len(open_), kind), pa.array([r[i] for r in finished], kind)])
            for i, kind in enumerate(_NODE_TYPES)
        ]
        return pa.RecordBatch.from_arrays(columns, names=[*_PATH, *_NODE])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        peeler = Peeler(whole=runs == 1)
        for batch in batches:
            for row in range(batch.num_rows):
                turns, lengths, first, gathered = (batch.column(name)[row].as_py() for name in _PATH)
                peeler.add(turns, lengths, first, [tuple(values[name] for name in _GATHERED) for values in gathered])
                if len(peeler.finished) >= 4096:
                    yield record(peeler.open, peeler.finished)
                    peeler.open, peeler.finished = [], []
        peeler.end()
        yield record(peeler.open, peeler.finished)

    if runs == 1:
        dealt = paths.coalesce(1)
    else:
        dealt = paths.repartitionByRange(*([runs] if runs else []), "turns")
    return dealt.sortWithinPartitions("turns").mapInArrow(task, _SCHEMA)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, turns (the digests of its turns in order) and lengths (their code points).

    See :func:`prefix_trie` for the arguments.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    digest = F.unhex(F.md5(said.cast("binary")))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn"), digest.alias("digest"), F.char_length(text).cast("long").alias("length")).alias("said"),
    )
    found = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        found = ids.join(found, "conv_id", "left")
    none = F.array().cast("array<binary>")
    digests = F.coalesce(F.col("said.digest"), none)
    joined = F.aggregate(digests, F.lit(b""), lambda all_, one: F.concat(all_, one))
    return found.filter("conv_id is not null").select(
        "conv_id", joined.alias("turns"), F.coalesce("said.length", F.array().cast("array<long>")).alias("lengths")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of conversation prefixes, and the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text. The turns of a conversation are ordered by ``turn``, null first, and equal
    numbers by a digest of role and text; a null role or text is an empty one. ``conversations`` may name further ids,
    whose conversations have no turns. Rows with a null conv_id are left out. Other columns are not read.

    Nodes have node and parent (binary names; null for the root's parent); conv_id, the smallest id of the conversations
    that begin with the node's turns; depth; n_convs, how many those are; n_children; n_leaves, the childless nodes of the
    subtree; saved_tokens, for all nodes of the subtree, the code points of the last turn times the conversations beyond the
    first. The second table has conv_id and node. Both are empty without conversations.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    equal = paths.groupBy("turns").agg(
        F.count("*").alias("conversations"), F.min("conv_id").alias("smallest"), F.first("lengths").alias("lengths")
    )
    own = F.struct("conversations", "smallest", *[F.lit(0).cast("long").alias(name) for name in _GATHERED[2:]])
    open_ = equal.select("turns", "lengths", F.size("lengths").cast("long").alias("first"), F.array(own).alias("gathered"))

    rounds = [stored(_peeled(open_, None), "peeled-turns")]
    runs = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while runs > 1:
        runs = max(1, runs // FEWER_RUNS)
        rounds.append(stored(_peeled(rounds[-1].filter("turns is not null").select(*_PATH), runs), "peeled-turns"))
    nodes = reduce(DataFrame.unionByName, [r.filter("node is not null").select(*_NODE) for r in rounds])
    steps = F.sequence(F.lit(0), F.floor(F.octet_length("turns") / DIGEST).cast("int") - 1)
    digests = F.when(F.octet_length("turns") > 0, F.transform(steps, lambda i: F.substring("turns", i * DIGEST + 1, F.lit(DIGEST))))
    name = F.aggregate(
        F.coalesce(digests, F.array().cast("array<binary>")), F.lit(ROOT), lambda key, turn: F.unhex(F.md5(F.concat(key, turn)))
    )
    return nodes, paths.select("conv_id", name.alias("node"))


def list_digests(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, sha256) of each binary key's numbers in rising order, written in decimal and joined by commas.

    Numbers are range-sorted and written in short pieces first, so that a key with very many of them is spread over tasks
    and the one that hashes its text reads a stream.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = batch.column("key").to_pylist(), batch.column("value").to_pylist()
            out, start = [], 0
            for i in range(1, len(keys) + 1):
                if i == len(keys) or keys[i] != keys[start] or i - start == CHUNK_IDS:
                    out.append((keys[start], values[start], ",".join(map(str, values[start:i]))))
                    start = i
            columns = zip(*out, strict=True) if out else ([], [], [])
            types = (pa.binary(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["key", "value", "text"]
            )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if key == current:
                    state.update(b",")
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                state.update(text.encode())
            yield record(done)
        yield record([(current, state.hexdigest())] if state else [])

    def record(done: list[tuple]) -> pa.RecordBatch:
        keys, texts = zip(*done, strict=True) if done else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(texts, pa.string())], names=[key, "sha256"])

    sorted_ = rows.select(F.col(key).alias("key"), F.col(value).alias("value")).repartitionByRange("key", "value")
    written = sorted_.sortWithinPartitions("key", "value").mapInArrow(pieces, "key binary, value long, text string")
    return written.repartition("key").sortWithinPartitions("key", "value").mapInArrow(digests, f"`{key}` binary, sha256 string")


def describe_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of :func:`prefix_trie`, with its parent's conv_id and a digest of the conversations that end there.

    ends_sha256 is the SHA-256 of their ids in rising order, joined by commas; that of an empty text where none ends.
    """
    nodes, ends = prefix_trie(turns, conversations)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    described = join_spread(nodes, parents, "parent").join(list_digests(ends, "node", "conv_id"), "node", "left")
    return described.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
