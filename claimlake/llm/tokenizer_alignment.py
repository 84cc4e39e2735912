"""Alignment of two tokenizers' tokens over a corpus, with each distinct text encoded once.

Where tokens of both tokenizers end at the same byte, the text is cut into groups. Tokens of a group are linked: they
cover the same characters. How many documents link a pair of ids tells which tokens of one vocabulary stand for which
of the other.

1. Texts are shuffled by their full text, so that copies meet and count as one text with a multiplicity.
2. Each distinct text is encoded and aligned once. Blocks of texts keep each text's linked pairs as positions in a list of
   the block's distinct pairs, and only these lists are shuffled to count documents for each pair.
3. The counts return to the blocks, each text's measures are summed up there, and joined to the documents by a digest of
   the text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import binary_array, join_spread, slices, stored
from claimlake.llm.curve_packing import encoding
from claimlake.llm.hashing import text_bytes

PIECE_FILE = "piece_bpe_32k.model"
# Text in one block, about; a longer text is a block of its own.
BLOCK_BYTES = 12 << 20
# Text that is encoded in one step, about.
STEP_BYTES = 1 << 19
# Groups with more links than this have their equal tokens merged before they are paired.
LARGE_GROUP = 256


@cache
def _piece_model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


@cache
def _byte_level_sizes(tokenizer_dir: str) -> np.ndarray:
    """The number of bytes of each id of the byte-level vocabulary, whose tokens always spell their text."""
    codec = encoding(tokenizer_dir)
    return np.array([len(codec.decode_single_token_bytes(i)) for i in range(codec.n_vocab)])


@cache
def _piece_bytes(path: str) -> list[bytes]:
    """The bytes of each id of the piece vocabulary: U+2581 in a piece stands for a space, <0xHH> for one byte."""
    model = _piece_model(path)
    spell = lambda i, piece: bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("\u2581", " ").encode()
    return [spell(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]


@cache
def _piece_sizes(path: str) -> np.ndarray:
    return np.array([len(piece) for piece in _piece_bytes(path)])


def encode_both(texts: list[str], tokenizer_dir: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The ids that both tokenizers give to each text after a space; none where the pieces spell another text."""
    codec, path = encoding(tokenizer_dir), os.path.join(tokenizer_dir, PIECE_FILE)
    spelled, none = _piece_bytes(path), np.empty(0, np.int64)
    first, second = [], []
    for text, pieces in zip(texts, _piece_model(path).encode(texts, num_threads=1), strict=True):
        text = " " + text
        same = len(text) > 1 and b"".join(map(spelled.__getitem__, pieces)) == text.encode()
        first.append(codec.encode_to_numpy(text, disallowed_special=()).astype(np.int64) if same else none)
        second.append(np.array(pieces, np.int64) if same else none)
    return first, second


@cache
def _digits(size: int) -> np.ndarray:
    """The decimal digits of the numbers below ``size`` as bytes, with zero bytes behind them."""
    numbers = np.array([str(i).encode() for i in range(size)])
    return numbers.view(np.uint8).reshape(size, -1)


class Aligned:
    """The common groups of two token sequences for each of many texts."""

    def __init__(self, first: list[np.ndarray], second: list[np.ndarray], first_sizes: np.ndarray, second_sizes: np.ndarray):
        none = [np.empty(0, np.int64)]
        self.vocabularies = len(first_sizes), len(second_sizes)
        self.counts = [np.array([len(x) for x in ids], np.int64) for ids in (first, second)]
        self.ids = [np.concatenate(ids or none) for ids in (first, second)]
        ends = [np.cumsum(sizes[ids]) for sizes, ids in zip((first_sizes, second_sizes), self.ids, strict=True)]
        # Tokens that end where one of the other tokenizer does are the last of their group.
        self.last = [np.isin(ends[0], ends[1], assume_unique=True), np.isin(ends[1], ends[0], assume_unique=True)]
        self.group = [np.cumsum(last) - last for last in self.last]
        self.groups = int(self.last[0].sum())
        self.tokens = [np.bincount(group, minlength=self.groups) for group in self.group]
        bounds = np.append(0, np.cumsum(self.last[0]))[np.append(0, np.cumsum(self.counts[0]))]
        self.text_groups = np.diff(bounds)
        self.text = np.repeat(np.arange(len(first)), self.text_groups)
        links = np.append(0, np.cumsum(self.tokens[0] * self.tokens[1]))
        self.text_links = np.diff(links[bounds])

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2``; empty for a text without tokens."""
        tables = [_digits(size) for size in self.vocabularies]
        width = max(table.shape[1] for table in tables)
        out = np.zeros((sum(map(len, self.ids)), width + 1), np.uint8)
        before = [np.cumsum(self.tokens[1]) - self.tokens[1], np.cumsum(self.tokens[0])]
        for k, end in enumerate("|;"):
            place = np.arange(len(self.ids[k])) + before[k][self.group[k]]
            out[place, : tables[k].shape[1]] = tables[k][self.ids[k]]
            out[place, width] = np.where(self.last[k], ord(end), ord(","))
        written = np.append(0, np.cumsum(np.count_nonzero(out, axis=1)))[np.append(0, np.cumsum(sum(self.counts)))]
        data = out[out != 0].tobytes()
        return [
            hashlib.sha256(data[a : b - 1]).hexdigest() if b > a else ""
            for a, b in zip(written[:-1].tolist(), written[1:].tolist(), strict=True)
        ]

    def _tokens_in_groups(self, k: int, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, id and number of each token; equal tokens of a large group are one."""
        group, ids = self.group[k], self.ids[k]
        merged = large[group]
        if not merged.any():
            return group, ids, np.ones(len(ids), np.int64)
        codes, times = np.unique(group[merged] * self.vocabularies[k] + ids[merged], return_counts=True)
        of, token = np.divmod(codes, self.vocabularies[k])
        group, ids = np.append(group[~merged], of), np.append(ids[~merged], token)
        order = np.argsort(group, kind="stable")
        return group[order], ids[order], np.append(np.ones(len(group) - len(of), np.int64), times)[order]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair and number of links of each distinct pair of linked ids of each text, in order of the texts."""
        large = self.tokens[0] * self.tokens[1] > LARGE_GROUP
        of, left, left_times = self._tokens_in_groups(0, large)
        right_of, right, right_times = self._tokens_in_groups(1, large)
        bounds = np.searchsorted(right_of, np.arange(self.groups + 1))
        partners = np.diff(bounds)[of]
        ends = np.cumsum(partners)
        other = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[of] - ends + partners, partners)
        size = self.vocabularies[0] * self.vocabularies[1]
        codes = np.repeat(self.text[of] * size + left * self.vocabularies[1], partners) + right[other]
        if large.any():
            codes, place = np.unique(codes, return_inverse=True)
            times = np.bincount(place, np.repeat(left_times, partners) * right_times[other]).astype(np.int64)
        else:
            codes, times = np.unique(codes, return_counts=True)
        return *np.divmod(codes, size), times


def _blocks(texts: DataFrame, tokenizer_dir: str, block_bytes: int) -> DataFrame:
    """One row per block: measures of its texts, the links of each as places in a list of pairs, and that list."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _byte_level_sizes(tokenizer_dir), _piece_sizes(os.path.join(tokenizer_dir, PIECE_FILE))
        number, held, parts = TaskContext.get().partitionId() << 32, 0, []
        for batch in slices(batches, "text", STEP_BYTES):
            aligned = Aligned(*encode_both(batch.column("text").to_pylist(), tokenizer_dir), *sizes)
            text, pairs, times = aligned.pairs()
            documents = batch.column("documents").to_numpy()
            measures = {
                "digest": batch.column("digest").to_pylist(),
                "n_a": aligned.counts[0],
                "n_b": aligned.counts[1],
                "n_groups": aligned.text_groups,
                "n_links": aligned.text_links,
                "groups_sha256": aligned.digests(),
                "n_pairs": np.bincount(text, minlength=batch.num_rows),
            }
            parts.append((measures, pairs, times, documents[text]))
            held += text_bytes(batch.column("text"))[1][-1]
            if held >= block_bytes:
                yield row(number, parts)
                number, held, parts = number + 1, 0, []
        if parts:
            yield row(number, parts)

    def row(number: int, parts: list[tuple]) -> pa.RecordBatch:
        measures, pairs, times, documents = zip(*parts, strict=True)
        distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
        documents = np.bincount(place, np.concatenate(documents), len(distinct)).astype(np.int64)
        fields = [pa.concat_arrays([pa.array(m[f.name], f.type) for m in measures]) for f in measures_type]
        lists = [pa.StructArray.from_arrays(fields, fields=list(measures_type))]
        lists.append(pa.StructArray.from_arrays([pa.array(distinct), pa.array(documents)], names=["pair", "documents"]))
        numbers = [binary_array([x.astype("<u4").tobytes()]) for x in (place, np.concatenate(times))]
        texts, pairs = (pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)
        return pa.RecordBatch.from_arrays([pa.array([number]), texts, *numbers, pairs], names=names)

    measures_type = pa.struct(
        [("digest", pa.binary()), *[(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")]]
        + [("groups_sha256", pa.string()), ("n_pairs", pa.int64())]
    )
    names = ["block", "texts", "places", "times", "pairs"]
    return texts.mapInArrow(
        task,
        "block long, texts array<struct<digest: binary, n_a: long, n_b: long, n_groups: long, n_links: long, "
        "groups_sha256: string, n_pairs: long>>, places binary, times binary, "
        "pairs array<struct<pair: long, documents: long>>",
    )


def _counted_pairs(blocks: DataFrame, second_size: int) -> DataFrame:
    """For each block, the corpus-wide documents of each pair in its list, and whether the first id has no better pair."""
    listed = blocks.select("block", F.posexplode("pairs").alias("place", "entry")).select("block", "place", "entry.*")
    counts = listed.groupBy("pair").agg(F.sum("documents").alias("count"))
    counts = stored(counts.withColumn("first", F.floor(F.col("pair") / second_size)), "pair-counts")
    best = counts.groupBy("first").agg(F.max("count").alias("most"))
    rated = counts.join(best, "first").select("pair", F.struct("count", (F.col("count") == F.col("most")).alias("best")).alias("c"))
    found = listed.join(rated, "pair").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "c.*"))).alias("found"))
    return found.select("block", F.col("found.count").alias("counts"), F.col("found.best").alias("best"))


def _measures(blocks: DataFrame, counted: DataFrame) -> DataFrame:
    """One row per distinct text with its measures."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                texts = pa.RecordBatch.from_struct_array(batch.column("texts")[row].values)
                places, times = (np.frombuffer(batch.column(c)[row].as_buffer(), "<u4") for c in ("places", "times"))
                bounds = np.append(0, np.cumsum(texts.column("n_pairs").to_numpy()))
                sums = []
                for name in ("best", "counts"):
                    values = batch.column(name)[row].values
                    values = np.empty(0, np.int64) if values is None else values.to_numpy(zero_copy_only=False)
                    total = np.append(0, np.cumsum(values.astype(np.int64)[places] * times))
                    sums.append(pa.array(total[bounds[1:]] - total[bounds[:-1]]))
                kept = [texts.column(c) for c in ("digest", "n_a", "n_b", "n_groups", "n_links")]
                yield pa.RecordBatch.from_arrays([*kept, *sums, texts.column("groups_sha256")], names=names)

    names = ["digest", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    joined = blocks.select("block", "texts", "places", "times").join(counted, "block", "left").drop("block")
    return joined.mapInArrow(
        task, "digest binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


def align_tokenizers(
    docs: DataFrame,
    tokenizer_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in each document.

    Both encode the text after one space, without special tokens; the strings of such tokens in a text are plain text.
    Columns: doc_id; n_a and n_b, the tokens of each; n_groups; n_links, the pairs of tokens that share a group; n_best,
    the links whose pair of ids is linked in as many documents as any pair of the first id; count_sum, those numbers of
    documents summed over all links; groups_sha256, a digest of the ids group by group.

    Null and empty texts, and those that the pieces do not spell exactly, have zeros and an empty digest. Every row of
    ``docs`` counts as a document, so null and repeated ids are kept as they are. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    copies = docs.filter("text != ''").groupBy("text").agg(F.count("*").alias("documents"))
    blocks = stored(_blocks(copies.select("text", digest, "documents"), tokenizer_dir, block_bytes), "aligned-texts")
    second_size = _piece_model(os.path.join(tokenizer_dir, PIECE_FILE)).get_piece_size()
    measures = _measures(blocks, _counted_pairs(blocks, second_size))
    joined = join_spread(docs.select("doc_id", digest), stored(measures, "alignment-measures"), "digest")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in measures.columns[1:-1]]
    return joined.select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
