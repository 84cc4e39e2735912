"""Passages of benchmark texts in a training corpus, found through a broadcast hash set of word windows.

1. The benchmark's texts are cut into windows of consecutive words. Their hashes and their text form an index that every
   task holds. A large benchmark is dealt into blocks of bounded size, one index and one pass over the corpus for each.
2. Every window of every document is looked up. A hit counts only if the words are the same, letter by letter.
3. Documents get the spans that were hit and the items those come from; spans or whole documents can then be removed.

Words are runs of letters, digits and characters beyond ASCII, with A to Z lowered.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.llm.common import slices, stored
from claimlake.llm.hashing import hash_spans, mix, text_bytes
from claimlake.llm.shingles import LOWER, ngram_hashes, word_spans

WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
WINDOW_WORDS = 10
# Benchmark text in one broadcast index, about; the index takes some ten times as much memory.
INDEX_BYTES = 16 << 20
# Slots of the table that rules out most windows before they are looked up.
_SLOT_BITS = 22
# Windows compared with the benchmark's text in one step.
_STEP = 1 << 15


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``start ... start + length - 1``, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Words:
    """The words of many texts: where each is, its hash, and the texts with one space between words."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        self.starts, self.ends = word_spans(data, offsets, WORD_BYTES)
        self.bounds = np.searchsorted(self.starts, offsets)
        self.text_offsets = offsets
        self.hashes = hash_spans(data, self.starts, self.ends)
        kept = WORD_BYTES[data]
        gaps = self.ends[self.ends < len(data)]
        gaps = gaps[~kept[gaps]]
        data[gaps] = ord(" ")
        kept[gaps] = True
        place = np.cumsum(kept) - kept
        self.plain = data[kept]
        self.plain_starts, self.plain_ends = place[self.starts], place[self.ends - 1] + 1

    def windows(self, size: int, seed: int) -> np.ndarray:
        """The hash of the ``size`` words that begin at each word; the last few words begin none."""
        return ngram_hashes(mix(self.hashes ^ np.uint64(seed)), size)

    def begins(self, size: int) -> np.ndarray:
        """Words at which ``size`` words of the same text begin."""
        return _ranges(self.bounds[:-1], np.maximum(np.diff(self.bounds) - size + 1, 0))


def _same(a: Words, at: np.ndarray, b: Words, places: np.ndarray, size: int) -> np.ndarray:
    """Whether the windows of ``size`` words at ``at`` in ``a`` and at ``places`` in ``b`` have the same text."""
    lengths = a.plain_ends[at + size - 1] - a.plain_starts[at]
    same = lengths == b.plain_ends[places + size - 1] - b.plain_starts[places]
    for i in range(0, len(at), _STEP):
        part = np.flatnonzero(same[i : i + _STEP]) + i
        if len(part):
            left = a.plain[_ranges(a.plain_starts[at[part]], lengths[part])]
            right = b.plain[_ranges(b.plain_starts[places[part]], lengths[part])]
            firsts = np.cumsum(lengths[part]) - lengths[part]
            same[part] = np.logical_and.reduceat(left == right, firsts)
    return same


class WindowIndex:
    """The distinct windows of some benchmark texts and the items that each occurs in.

    A text with fewer words than a window is one window. ``sizes`` maps a number of words to sorted hashes, the place of
    each window in ``words``, and the items of each as a range of ``items``.
    """

    def __init__(self, texts: pa.Array, items: np.ndarray, window_words: int = WINDOW_WORDS):
        self.words = Words(texts)
        counts = np.diff(self.words.bounds)
        for self.seed in count():  # until no two different windows share a hash
            self.sizes = {}
            for size in np.unique(np.minimum(counts[counts > 0], window_words)).tolist():
                found = self._distinct(size, counts, items, window_words)
                if found is None:
                    break
                self.sizes[size] = found
            else:
                return

    def _distinct(self, size: int, counts: np.ndarray, items: np.ndarray, window_words: int) -> tuple | None:
        at = self.words.begins(size)
        of = np.searchsorted(self.words.bounds, at, "right") - 1
        # Longer texts have no windows of this size, unless it is the full one.
        chosen = (counts[of] == size) | (size == window_words)
        at, of = at[chosen], items[of[chosen]]
        hashes = self.words.windows(size, self.seed)[at]
        order = np.lexsort((of, hashes))
        at, of, hashes = at[order], of[order], hashes[order]
        new_hash = np.append(True, hashes[1:] != hashes[:-1])
        first = np.flatnonzero(new_hash)[np.cumsum(new_hash) - 1]
        if not _same(self.words, at, self.words, at[first], size).all():
            return None
        new_item = new_hash | np.append(True, of[1:] != of[:-1])
        bounds = np.append(np.cumsum(new_item)[new_hash] - 1, new_item.sum())
        slots = np.zeros(1 << _SLOT_BITS, bool)
        slots[hashes >> np.uint64(64 - _SLOT_BITS)] = True
        return hashes[new_hash], at[new_hash], of[new_item], bounds, slots

    def hits(self, docs: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words of ``docs`` lie in a window of the index, and the pairs (document, item) that share one."""
        edges = np.zeros(len(docs.hashes) + 1, np.int64)
        pairs = [np.empty((2, 0), np.int64)]
        for size, (hashes, places, items, bounds, slots) in self.sizes.items():
            at = docs.begins(size)
            looked_up = docs.windows(size, self.seed)[at]
            likely = slots[looked_up >> np.uint64(64 - _SLOT_BITS)]
            at, looked_up = at[likely], looked_up[likely]
            entry = np.minimum(np.searchsorted(hashes, looked_up), len(hashes) - 1)
            same = hashes[entry] == looked_up
            at, entry = at[same], entry[same]
            same = _same(docs, at, self.words, places[entry], size)
            at, entry = at[same], entry[same]
            edges[at] += 1
            edges[at + size] -= 1
            # Each window once for each document, then the items of each window.
            seen = np.unique(np.stack([np.searchsorted(docs.bounds, at, "right") - 1, entry]), axis=1)
            lengths = np.diff(bounds)[seen[1]]
            found = np.stack([np.repeat(seen[0], lengths), items[_ranges(bounds[seen[1]], lengths)]])
            pairs.append(np.unique(found, axis=1))
        of, items = np.unique(np.concatenate(pairs, axis=1), axis=1)
        return np.cumsum(edges)[:-1] > 0, of, items


def _spans(docs: Words, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of hit words: the text of each, its first byte and its end within that text."""
    cut = np.zeros(len(hit) + 1, bool)
    cut[docs.bounds] = True
    first = np.flatnonzero(hit & (cut[:-1] | ~np.append(False, hit[:-1])))
    last = np.flatnonzero(hit & (cut[1:] | ~np.append(hit[1:], False)))
    of = np.searchsorted(docs.bounds, first, "right") - 1
    return of, docs.starts[first] - docs.text_offsets[of], docs.ends[last] - docs.text_offsets[of]


def _lists(of: np.ndarray, values: pa.Array, rows: int) -> pa.Array:
    """A list for each row, from values in the order of their rows ``of``."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(rows + 1)), pa.int32()), values)


def _scan(docs: DataFrame, index: WindowIndex, names: pa.Array, text_col: str, item_type: T.DataType) -> DataFrame:
    """One pass over the documents; spans and items of earlier passes, if any, are kept."""
    shared = docs.sparkSession.sparkContext.broadcast((index, names))
    others = [f for f in docs.schema.fields if f.name not in ("n_words", "n_hit", "items", "spans")]
    again = len(others) < len(docs.schema.fields)
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    added = [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(item_type)),
        T.StructField("spans", T.ArrayType(span)),
    ]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, names = shared.value
        for batch in slices(batches, text_col):
            rows = batch.num_rows
            words = Words(batch.column(text_col))
            hit, of, items = index.hits(words)
            items = names.take(pa.array(items))
            if again:
                spans = batch.column("spans")
                starts, ends = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
                base = np.repeat(words.text_offsets[:-1], spans.value_lengths().to_numpy())
                first, last = np.searchsorted(words.starts, base + starts), np.searchsorted(words.ends, base + ends)
                hit[_ranges(first, last - first + 1)] = True
                earlier = batch.column("items")
                of = np.concatenate([of, np.repeat(np.arange(rows), earlier.value_lengths().to_numpy())])
                order = np.argsort(of, kind="stable")
                items, of = pa.concat_arrays([items, earlier.flatten()]).take(pa.array(order)), of[order]
            total = np.append(0, np.cumsum(hit))
            span_of, starts, ends = _spans(words, hit)
            spans = pa.StructArray.from_arrays([pa.array(starts), pa.array(ends)], names=["start", "end"])
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(f.name) for f in others],
                    pa.array(np.diff(words.bounds)),
                    pa.array(np.diff(total[words.bounds])),
                    _lists(of, items, rows),
                    _lists(span_of, spans, rows),
                ],
                names=[f.name for f in [*others, *added]],
            )

    return docs.mapInArrow(task, T.StructType([*others, *added]))


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """``docs`` with the passages that they share with benchmark texts.

    Adds n_words; n_hit, the words that lie in a shared window; items, the ids of the benchmark rows with a shared
    window, each once; spans, the first byte and the end in UTF-8 of each run of such words. A benchmark text with fewer
    words than a window is one window; one without words, empty or null has none. Rows of the benchmark with the same id
    are one item, and those with a null id give spans but no item. Null documents have no words. Every row of ``docs`` is
    searched, whatever its id. Columns with the added names are replaced; all others are kept.
    """
    docs = docs.select(*[docs[c] for c in docs.columns if c not in ("n_words", "n_hit", "items", "spans")])
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).filter("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // index_bytes))
    for block in range(blocks):
        # Windows never cross texts, so the benchmark can be dealt out by text.
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts, ids = (part[name].combine_chunks() if part.num_rows else part[name].type for name in ("text", "item"))
        if part.num_rows == 0:
            texts, ids = pa.array([], texts), pa.array([], ids)
        coded = ids.dictionary_encode(null_encoding="encode")
        index = WindowIndex(texts, coded.indices.to_numpy().astype(np.int64), window_words)
        docs = _scan(docs, index, coded.dictionary, text_col, items.schema["item"].dataType)
        if block < blocks - 1:
            docs = stored(docs, "benchmark-passages")
    return docs.withColumn("items", F.array_distinct(F.array_compact("items")))


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", whole_documents: bool = False, **options
) -> DataFrame:
    """``docs`` without the words they share with benchmark texts, or without the documents that hold such words.

    Takes the options of :func:`find_benchmark_passages` and returns the columns of ``docs``.
    """
    found = find_benchmark_passages(docs, benchmark, text_col=text_col, **options)
    if whole_documents:
        return found.filter("n_hit = 0").select(*[found[c] for c in docs.columns if c in found.columns])
    kept = [f for f in found.schema.fields if f.name in docs.columns]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts = []
            for text, spans in zip(batch.column(text_col).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                if spans:
                    data = text.encode()
                    edges = [0, *[edge for span in spans for edge in (span["start"], span["end"])], len(data)]
                    text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if f.name == text_col else batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept])

    return found.mapInArrow(task, T.StructType(kept))
