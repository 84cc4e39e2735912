"""Packing of tokenized documents into fixed-length sequences along a space-filling curve.

Each document's bag of tokens is hashed to a vector and projected to three dimensions. Documents are range-sorted by
the Hilbert key of that point, so that similar documents become neighbours, and their tokens are laid end to end into
sequences. A document that does not fit is continued in the next sequence, so only the last sequence of a range holds
padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import binary_array, slices, stored

SEQUENCE_LENGTH = 2048
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256
# How the vocabulary's byte-pair encoding cuts text into words, written so that the matcher never goes back.
WORD_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

DIMENSIONS = 3
FEATURES = 1024
BITS = 16
# Points are quantized over this many standard deviations to each side of zero.
REACH = 4.0


@cache
def encoding(tokenizer_dir: str):
    import tiktoken

    with open(os.path.join(tokenizer_dir, VOCABULARY_FILE), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: END_OF_TEXT_ID}
    )


@cache
def _directions() -> np.ndarray:
    """A random direction for each hashed token."""
    return np.random.default_rng(7).standard_normal((FEATURES, DIMENSIONS))


def document_point(ids: np.ndarray) -> np.ndarray:
    """The projection of a document's hashed, length-normalized token counts."""
    weights = np.log1p(np.bincount(ids & (FEATURES - 1), minlength=FEATURES))
    return weights @ _directions() / max(float(np.linalg.norm(weights)), 1e-9)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of integer points, one row each, with coordinates below ``2**bits``.

    After J. Skilling, "Programming the Hilbert curve" (2004): undo the rotations from the highest bit down, Gray-encode
    and interleave the bits.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            inverted = (x[i] & q) != 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(inverted, p, swapped)
            if i:
                x[i] ^= swapped
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flips ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= flips
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            keys = (keys << 1) | ((x[i] >> bit) & 1)
    return keys


def _tokenized(docs: DataFrame, tokenizer_dir: str, end_id: int) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(tokenizer_dir)
        end = np.array([end_id], np.uint16)
        for batch in slices(batches, "text"):
            ids = [
                np.append(codec.encode_to_numpy(text or "", allowed_special="all").astype(np.uint16), end)
                for text in batch.column("text").to_pylist()
            ]
            points = np.stack([document_point(x) for x in ids])
            grid = np.clip((points / REACH + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(hilbert_keys(grid)), binary_array([x.tobytes() for x in ids])],
                names=["id", "curve_key", "ids"],
            )

    return docs.mapInArrow(task, "id long, curve_key long, ids binary")


def _packed(ordered: DataFrame, length: int) -> DataFrame:
    def record(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(zip(*rows, strict=True), kinds, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], names=names)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = TaskContext.get().partitionId() * (length << 32)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column("id").to_pylist(), batch.column("ids"), strict=True):
                ids = np.frombuffer(ids.as_buffer(), np.uint16).astype("<u4")
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(position, length)
                    piece = ids[start : start + length - offset]
                    rows.append((doc, start, len(piece), piece.tobytes(), len(ids), sequence, offset))
                    start += len(piece)
                    position += len(piece)
                if len(rows) >= 4096:
                    yield record(rows)
                    rows = []
            if rows:
                yield record(rows)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    return ordered.mapInArrow(
        task, "id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    )


def pack_along_curve(
    docs: DataFrame,
    tokenizer_dir: str,
    end_id: int = 1,
    length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents with their places in sequences of ``length`` tokens.

    Columns: doc_id; start, the number of the document's tokens before the piece; length; tokens, the piece's ids as
    little-endian unsigned 32-bit integers; doc_tokens, the whole document's number of tokens; sequence_id; offset, the
    piece's place in that sequence. Every document ends with ``end_id``, so null and empty texts are one token. Every
    row is packed, whatever its id: null and repeated ids are kept as they are. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    tokenized = stored(_tokenized(texts, tokenizer_dir, end_id), "tokenized")
    # Copies share a key; the hash of the id lets a large group of them spread over several ranges.
    spread = F.xxhash64("id")
    ordered = tokenized.repartitionByRange("curve_key", spread).sortWithinPartitions("curve_key", spread)
    return _packed(ordered.select("id", "ids"), length).withColumnRenamed("id", "doc_id")
