"""Distinct word n-grams of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.hashing import hash_spans, mix, text_bytes

# Bytes that words consist of: all but ASCII white space, or ASCII letters and whatever is not ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def word_spans(data: np.ndarray, offsets: np.ndarray, inside_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each run of the bytes marked in ``inside_word``; the texts' ``offsets`` cut runs."""
    # One more byte than the data, so that a text's end always has a position.
    inside = np.append(inside_word[data], False)
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before_or_cut = before.copy()
    before_or_cut[offsets] = False
    cut_or_space = ~inside
    cut_or_space[offsets] = True
    return np.flatnonzero(inside & ~before_or_cut), np.flatnonzero(cut_or_space & before)


def word_hashes(texts: pa.Array, inside_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words begin (n + 1 positions).

    Words are runs of the bytes marked in ``inside_word``; A to Z are lowered.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, inside_word)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, ngram: int) -> np.ndarray:
    """A hash of the n-gram that begins at each word."""
    full = max(len(words) - ngram + 1, 0)
    grams = np.zeros(full, np.uint64)
    for k, weight in enumerate(_weights(ngram)):
        grams += words[k : k + full] * weight
    return mix(grams)


def _weights(ngram: int) -> np.ndarray:
    return mix(np.arange(1, ngram + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, ngram: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text.

    A text with fewer words is one n-gram; one without words has none.
    """
    words, bounds = word_hashes(texts)
    grams = ngram_hashes(words, ngram)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= ngram:
            sets.append(np.unique(grams[a : b - ngram + 1]))
        elif b > a:
            whole = np.sum(words[a:b] * _weights(ngram)[: b - a], keepdims=True, dtype=np.uint64)
            sets.append(mix(whole + np.uint64(b - a)))
        else:
            sets.append(grams[:0])
    return sets


def _repeats(grams: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Places of n-grams that occur earlier in the same text; ``of`` tells the text of each."""
    # Few n-grams repeat, so one plain sort finds their values and only those are put in order by text.
    keys = grams + of.astype(np.uint64) * _weights(1)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.empty(0, np.int64)
    places = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys)
    places = places[np.lexsort((grams[places], of[places]))]
    same = (grams[places[1:]] == grams[places[:-1]]) & (of[places[1:]] == of[places[:-1]])
    return places[1:][same]


def shingle_table(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of many short texts, one text after another, and the number of each text.

    A text with fewer words is one n-gram; one without words has none.
    """
    words, bounds = word_hashes(texts)
    lengths = np.diff(bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < ngram))
    whole = lengths[short].astype(np.uint64)
    for k, weight in enumerate(_weights(ngram)[:-1]):
        longer = lengths[short] > k
        whole[longer] += words[bounds[short[longer]] + k] * weight
    # The n-grams of short texts stand behind those that begin at each word.
    grams = np.concatenate([ngram_hashes(words, ngram), mix(whole)])
    begins = bounds[:-1].copy()
    begins[short] = len(grams) - len(short) + np.arange(len(short))
    counts = np.where(lengths > 0, np.maximum(lengths - ngram + 1, 1), 0)
    of = np.repeat(np.arange(len(counts)), counts)
    grams = grams[np.arange(len(of)) + np.repeat(begins - np.cumsum(counts) + counts, counts)]
    repeats = _repeats(grams, of)
    return np.delete(grams, repeats), counts - np.bincount(of[repeats], minlength=len(counts))


# Slots of a table of hashed counts. It tells frequent shingles from rare ones at any corpus size: those that share a
# slot add nearly the same to each, and a frequent one stands out.
RARITY_BITS = 18
RARITY_SLOTS = 1 << RARITY_BITS


def rarity_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def rarest_first(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A sorted hash set in order of rising counts; ties keep the order of hashes, so all sets are ordered alike."""
    return hashes[np.argsort(counts[rarity_slots(hashes)], kind="stable")]


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """The place of each slot in order of rising counts."""
    ranks = np.empty(RARITY_SLOTS, np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(RARITY_SLOTS, dtype=np.uint64)
    return ranks


def rarity_order(hashes: np.ndarray, of: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Places of the hashes of many sets, set by set and the rarest first; ``of`` tells the set of each.

    Hashes of one slot follow in the order of their other bits, so all sets are ordered alike.
    """
    if not len(hashes):
        return np.empty(0, np.int64)
    low = np.uint64(64 - RARITY_BITS)
    rarity = (ranks[rarity_slots(hashes)] << low) | (hashes & ((np.uint64(1) << low) - np.uint64(1)))
    # One number for the set and the upper bits of the rarity sorts much faster than two; they rarely fail to tell.
    bits = np.uint64(int(of.max()).bit_length())
    keys = rarity >> bits
    if bits:
        keys |= of.astype(np.uint64) << (np.uint64(64) - bits)
    order = np.argsort(keys)
    ordered = keys[order]
    return np.lexsort((rarity, of)) if (ordered[1:] == ordered[:-1]).any() else order


def prefix_length(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many elements of a set to look at: similar sets share one of them, since few elements may differ."""
    return size - (size * percent + 99) // 100 + (size > 0)


def set_id(hashes: np.ndarray) -> bytes:
    """A 128-bit name of a sorted hash set."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def rarity_table(counts: DataFrame) -> np.ndarray:
    """Sum up the rows ``slot``, ``count`` of all tasks; a table of fixed size."""
    total = counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    table = np.zeros(RARITY_SLOTS, np.int64)
    table[total["slot"].to_numpy()] = total["count"].to_numpy()
    return table
