"""Vectorized 64-bit hashes of byte spans, used for words, shingles and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Odd multiplier of the polynomial hash and the seed of its table of byte values.
MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base, np.uint64)) * np.uint64(pow(base, -1, 2**64))


_POWERS = _powers(MULTIPLIER, _BLOCK)
_INVERSE = _powers(pow(MULTIPLIER, -1, 2**64), _BLOCK)
_HIGH = np.uint64(16)
_LOW = np.int64(_BLOCK - 1)
_BLOCK_BASE = pow(MULTIPLIER, _BLOCK, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values whose output bits all depend on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span ``data[start:end]`` of a uint8 array; equal bytes give equal hashes.

    Spans must be sorted and must not overlap or be empty.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    blocks = len(data) // _BLOCK + 1
    terms = _BYTES[data]
    high = _powers(_BLOCK_BASE, blocks)
    for b in range(blocks):
        part = terms[b * _BLOCK : (b + 1) * _BLOCK]
        part *= _POWERS[: len(part)] * high[b]
    sums = np.add.reduceat(terms, np.stack([starts, np.minimum(ends, len(data) - 1)], 1).ravel())[::2]
    if ends[-1] == len(data):
        sums[-1] = terms[starts[-1] :].sum(dtype=np.uint64)
    low = _powers(pow(_BLOCK_BASE, -1, 2**64), blocks)
    sums *= _INVERSE[starts & _LOW] * low[starts >> 16]
    return mix(sums + (ends - starts).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one text after another, and the n + 1 offsets of the texts.

    Nulls become empty texts.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
