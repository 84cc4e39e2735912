"""Byte-pair encoding through a table of distinct words, and decoding through the vocabulary's pieces.

Byte-pair merges never cross a word, so a corpus needs each distinct word encoded only once:

1. Texts are split into words. Each block of documents is stored as its own word list and, per document, the words'
   positions in that list.
2. The word lists of all blocks are dealt out by word, and each distinct word is encoded once.
3. The ids go back to the blocks and replace the positions.

What is moved is each block's distinct words and the short positions, not one row per word.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import binary_array, slices
from claimlake.session import fresh_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level tokenizers of this family cut text into words, written so that the matcher never goes back.
WORD_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++\Z|\s+(?!\S)|\s"""
# Text in one block, about; larger blocks repeat fewer words but need more memory.
BLOCK_BYTES = 24 << 20
# Words whose ids a task remembers, about.
KNOWN_WORDS = 1 << 20
# Shares in which a block's word list is dealt out.
WORD_SHARES = 128


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@cache
def _pieces(path: str) -> list[bytes]:
    """The bytes of each id. Vocabularies write bytes as printable characters: most stand for themselves, the others
    follow from U+0100 on, in order."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    pieces = {i: bytes(byte_of[c] for c in piece) for piece, i in spec["model"]["vocab"].items()}
    pieces |= {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


@cache
def _splitter(path: str):
    """Finds special tokens and the words between them."""
    import regex

    with open(path, encoding="utf-8") as file:
        special = [regex.escape(token["content"]) for token in json.load(file)["added_tokens"]]
    words = regex.compile(WORD_PATTERN).findall
    if not special:
        return words
    cut = regex.compile(f"({'|'.join(special)})").split

    def split(text: str) -> list[str]:
        parts = cut(text)
        if len(parts) == 1:
            return words(text)
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else words(part))]

    return split


@cache
def _codec() -> pa.Codec:
    return pa.Codec("zstd", compression_level=9)


def _squeezed(numbers: np.ndarray) -> bytes:
    """Unsigned numbers as compressed bytes: all lowest bytes first, then the upper ones, which are nearly all zero."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(8, "little") + _codec().compress(planes, asbytes=True)


def _numbers(squeezed: bytes) -> np.ndarray:
    size = int.from_bytes(squeezed[:8], "little")
    planes = np.frombuffer(pa.decompress(squeezed[8:], 4 * size, "zstd", asbytes=True), np.uint8)
    return planes.reshape(4, size).T.copy().view("<u4").ravel()


def _squeezed_words(words: list[str]) -> bytes:
    lengths = _squeezed(np.fromiter(map(len, words), np.int64, len(words)))
    text = "".join(words).encode()
    sizes = len(lengths).to_bytes(8, "little") + len(text).to_bytes(8, "little")
    return sizes + lengths + _codec().compress(text, asbytes=True)


def _words(squeezed: bytes) -> list[str]:
    cut, size = (int.from_bytes(squeezed[i : i + 8], "little") for i in (0, 8))
    ends = np.cumsum(_numbers(squeezed[16 : 16 + cut]), dtype=np.int64).tolist()
    text = pa.decompress(squeezed[16 + cut :], size, "zstd", asbytes=True).decode()
    return [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _share(word: str) -> int:
    return zlib.crc32(word.encode()) % WORD_SHARES


def _blocks(docs: DataFrame, path: str, block_bytes: int) -> DataFrame:
    """One row per block: its documents' ids, word counts and word positions, and its word list in shares."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = _splitter(path)
        block = TaskContext.get().partitionId() << 32
        ids, counts, codes, seen, held = [], [], [], {}, 0
        for batch in slices(batches, "text"):
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = split(text or "")
                codes.append(np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.uint32, len(words)))
                ids.append(doc)
                counts.append(len(words))
                held += len(text or "")
            if held >= block_bytes:
                yield row(block, ids, counts, codes, seen)
                block += 1
                ids, counts, codes, seen, held = [], [], [], {}, 0
        if ids:
            yield row(block, ids, counts, codes, seen)

    def row(block: int, ids: list, counts: list, codes: list[np.ndarray], seen: dict[str, int]) -> pa.RecordBatch:
        positions = np.concatenate(codes)
        shares = np.fromiter(map(_share, seen), np.int64, len(seen))
        # Words are numbered by share and, within it, by frequency, so that a share's ids come back as one range.
        uses = np.bincount(positions, minlength=len(seen))
        order = np.argsort(-uses, kind="stable")
        rank = np.empty(len(seen), np.uint32)
        rank[order] = np.arange(len(seen), dtype=np.uint32)
        words = list(seen)
        dealt = [[] for _ in range(WORD_SHARES)]
        for i in order.tolist():
            dealt[shares[i]].append(i)
        lists = [
            {"share": share, "words": _squeezed_words([words[i] for i in members])}
            for share, members in enumerate(dealt)
            if members
        ]
        # The ranks of each share's words in order; they stay in the block, only the words are sent out.
        ranks = np.concatenate([np.diff(rank[members], prepend=0) for members in dealt if members] or [rank])
        return pa.RecordBatch.from_arrays(
            [
                pa.array([block]),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([counts], pa.list_(pa.int64())),
                binary_array([_squeezed(rank[positions])]),
                binary_array([_squeezed(ranks)]),
                pa.array([lists], lists_type),
            ],
            names=["block", "ids", "counts", "codes", "ranks", "lists"],
        )

    lists_type = pa.list_(pa.struct([("share", pa.int32()), ("words", pa.binary())]))
    return docs.mapInArrow(
        task,
        "block long, ids array<long>, counts array<long>, codes binary, ranks binary, "
        "lists array<struct<share: int, words: binary>>",
    )


def _bucketed(blocks: DataFrame, buckets: int) -> DataFrame:
    """Store blocks in buckets, so that what belongs to them can be joined without moving them again."""
    spark = blocks.sparkSession
    path = fresh_dir(spark, "word-blocks")
    name = os.path.basename(path).replace("-", "_")
    writer = blocks.write.bucketBy(buckets, "block").option("compression", "zstd").option("path", path)
    writer.saveAsTable(name)
    return spark.table(name)


def _encoded(lists: DataFrame, path: str) -> DataFrame:
    """Encode the words of each row; a task that meets a word again looks it up."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = _tokenizer(path), {}
        for batch in batches:
            if len(known) > KNOWN_WORDS:
                known = {}
            ids, sizes = [], []
            for words in map(_words, batch.column("words").to_pylist()):
                new = [w for w in words if w not in known]
                for word, found in zip(new, tokenizer.encode_batch(new, add_special_tokens=False), strict=True):
                    known[word] = np.array(found.ids, np.uint32)
                found = [known[w] for w in words]
                sizes.append(_squeezed(np.fromiter(map(len, found), np.uint32, len(found))))
                ids.append(_squeezed(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("share"), binary_array(sizes), binary_array(ids)],
                names=["block", "share", "sizes", "ids"],
            )

    return lists.mapInArrow(task, "block long, share int, sizes binary, ids binary")


def _joined_ids(found: list[dict], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of a block's words, and where the ids of each numbered word begin and how many they are.

    ``found`` is in order of the shares, and ``ranks`` has the numbers of their words, each share's as differences.
    """
    none = [np.empty(0, np.uint32)]
    parts = [_numbers(x["sizes"]) for x in found]
    sizes, ids = np.concatenate(parts or none), np.concatenate([_numbers(x["ids"]) for x in found] or none)
    ends = np.cumsum([len(part) for part in parts], dtype=np.int64)
    numbers = [np.cumsum(r, dtype=np.uint32) for r in np.split(ranks, ends[:-1])] if found else none
    numbers = np.concatenate(numbers).astype(np.int64)
    begins = np.empty(len(numbers), np.int64)
    lengths = np.empty(len(numbers), np.int64)
    begins[numbers] = np.cumsum(sizes, dtype=np.int64) - sizes
    lengths[numbers] = sizes
    return ids, begins, lengths


def encode_and_decode(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per row of ``docs``: doc_id, ids (little-endian unsigned 32-bit integers) and decoded, the text those give.

    Ids are those of the tokenizer file's byte-level encoding without special tokens added; special tokens written in
    a text keep their own id. Null and empty texts have no ids and decode to an empty text. Every row is encoded, so
    null and repeated ids are kept as they are. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 2 * size // block_bytes
    blocks = _bucketed(_blocks(texts, tokenizer_path, block_bytes), buckets)
    lists = blocks.select("block", F.inline("lists")).repartition("share").select("block", "share", "words")
    found = (
        _encoded(lists, tokenizer_path)
        .repartition(buckets, "block")
        .groupBy("block")
        .agg(F.array_sort(F.collect_list(F.struct("share", "sizes", "ids"))).alias("found"))
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(tokenizer_path)
        for batch in batches:
            for block in range(batch.num_rows):
                docs_, counts, codes, found_ = (batch.column(c)[block].as_py() for c in ("ids", "counts", "codes", "found"))
                ranks = _numbers(batch.column("ranks")[block].as_py())
                words = _numbers(codes)
                ids, begins, lengths = _joined_ids(found_ or [], ranks)
                at, out = 0, []
                for doc, count in zip(docs_, counts, strict=True):
                    part, at = words[at : at + count], at + count
                    sizes = lengths[part]
                    steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    own = ids[np.repeat(begins[part], sizes) + steps]
                    decoded = b"".join(map(pieces.__getitem__, own.tolist())).decode("utf-8", "replace")
                    out.append((doc, own.astype("<u4").tobytes(), decoded))
                    if len(out) == 512 or at == len(words):
                        yield record(out)
                        out = []
                if out:
                    yield record(out)

    def record(rows: list[tuple]) -> pa.RecordBatch:
        ids, tokens, decoded = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), binary_array(list(tokens)), pa.array(decoded, pa.string())],
            names=["doc_id", "ids", "decoded"],
        )

    joined = blocks.select("block", "ids", "counts", "codes", "ranks").join(found, "block", "left")
    return joined.select("ids", "counts", "codes", "ranks", "found").mapInArrow(task, "doc_id long, ids binary, decoded string")
