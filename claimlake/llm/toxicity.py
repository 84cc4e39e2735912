"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled texts is turned into TF-IDF vectors over all of its words. Words that tell the labels apart
weigh most; the others decide where a text has none of these, so a copy of an example is always found. The examples
nearest to a text by exact cosine vote on its label, weighted by their similarity, and are returned as evidence.

Similarities come from an inverted index: words of many examples are a dense matrix, all others lists of examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import binary_array, labelled_sample, slices
from claimlake.llm.shingles import LETTERS, word_hashes

# The index holds about this many examples of each label.
EXAMPLES_PER_LABEL = 2000
# Chi-square with the label at which a word has a quarter of the full weight, and the share that every word has.
HALF_CHI_SQUARE = 20.0
LEAST_WEIGHT = 0.02
# Words in more than this share of the examples are kept as a dense matrix.
DENSE_SHARE = 1 / 32
# Texts that are compared with all examples at a time.
QUERIES = 128
NEIGHBOURS = 9
# Vote that the overall share of label 1 counts for: texts without known words get that share.
PRIOR_WEIGHT = 0.25
THRESHOLD = 0.7


@dataclass
class ExampleIndex:
    words: np.ndarray  # sorted hashes
    weights: np.ndarray  # of each word
    ids: np.ndarray
    labels: np.ndarray
    dense: np.ndarray  # (frequent words, examples)
    dense_row: np.ndarray  # of each word, -1 for those in lists
    begins: np.ndarray  # of each word's list; one more at the end
    examples: np.ndarray  # all lists one after another
    values: np.ndarray
    prior: float


def word_counts(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place in the sorted hashes ``words`` and count of each word of each text; other words are left out."""
    hashes, begins = word_hashes(texts, LETTERS)
    place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    known = words[place] == hashes
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))
    cells, counts = np.unique(owner[known] * len(words) + place[known], return_counts=True)
    return cells // len(words), cells % len(words), counts


def unit_values(row: np.ndarray, word: np.ndarray, counts: np.ndarray, weights: np.ndarray, rows: int) -> np.ndarray:
    """The values of sparse TF-IDF vectors of length 1."""
    # A word's repetitions count for little: one insult in a long text weighs as much as in a short one.
    values = counts / (counts + 1) * weights[word]
    return values / np.sqrt(np.bincount(row, values**2, minlength=rows))[row]


def build_index(
    words: np.ndarray, idf: np.ndarray, row: np.ndarray, word: np.ndarray, counts: np.ndarray, ids: np.ndarray,
    labels: np.ndarray, prior: float,
) -> ExampleIndex:
    """``row``, ``word`` and ``counts`` say how often each example holds each word."""
    n, ones = len(ids), labels.sum()
    used, both = np.bincount(word, minlength=len(words)), np.bincount(word, labels[row], minlength=len(words))
    # Chi-square of the 2 x 2 table of word and label.
    telling = (both * n - used * ones) ** 2 * n / np.maximum(used * (n - used) * ones * (n - ones), 1)
    weights = idf * ((telling / (telling + HALF_CHI_SQUARE)) ** 2 + LEAST_WEIGHT)
    values = unit_values(row, word, counts, weights, n)

    frequent = used > n * DENSE_SHARE
    dense_row = np.where(frequent, np.cumsum(frequent) - 1, -1)
    dense = np.zeros((frequent.sum(), n), np.float32)
    own = frequent[word]
    dense[dense_row[word[own]], row[own]] = values[own]
    rare = np.flatnonzero(~own)
    rare = rare[np.argsort(word[rare], kind="stable")]
    begins = np.append(0, np.cumsum(np.where(frequent, 0, used)))
    return ExampleIndex(words, weights, ids, labels, dense, dense_row, begins, row[rare], values[rare], prior)


def similarities(index: ExampleIndex, row: np.ndarray, word: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Cosine of each of ``rows`` sparse vectors with each example."""
    place = index.dense_row[word]
    own = place >= 0
    queries = np.zeros((rows, len(index.dense)), np.float32)
    queries[row[own], place[own]] = values[own]
    row, word, values = row[~own], word[~own], values[~own]
    sizes = index.begins[word + 1] - index.begins[word]
    at = np.arange(sizes.sum()) + np.repeat(index.begins[word] - np.cumsum(sizes) + sizes, sizes)
    cells = np.repeat(row, sizes) * len(index.ids) + index.examples[at]
    sums = np.bincount(cells, np.repeat(values, sizes) * index.values[at], minlength=rows * len(index.ids))
    return np.clip(queries @ index.dense + sums.reshape(rows, -1), 0, 1)


def nearest(index: ExampleIndex, texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k most similar examples of each text: similarities in falling order, and example numbers."""
    k = min(k, len(index.ids))
    row, word, counts = word_counts(texts, index.words)
    values = unit_values(row, word, counts, index.weights, len(texts))
    best, who = np.zeros((len(texts), k)), np.zeros((len(texts), k), np.int64)
    for i in range(0, len(texts), QUERIES):
        end = min(i + QUERIES, len(texts))
        part = slice(*np.searchsorted(row, [i, end]))
        similar = similarities(index, row[part] - i, word[part], values[part], end - i)
        top = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(similar, top, 1), axis=1, kind="stable"), 1)
        best[i:end], who[i:end] = np.take_along_axis(similar, top, 1), top
    return best, who


def _document_frequencies(texts: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many texts each of the sorted hashed words occurs, and the number of texts."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts the texts.
        counts = np.zeros(len(shared.value) + 1, np.int64)
        for batch in slices(batches, "text"):
            counts[:-1] += np.bincount(word_counts(batch.column("text"), shared.value)[1], minlength=len(shared.value))
            counts[-1] += batch.num_rows
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["word", "count"])

    found = texts.select("text").mapInArrow(task, "word long, count long")
    found = found.groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    total = np.zeros(len(words) + 1, np.int64)
    total[found["word"].to_numpy()] = found["count"].to_numpy()
    return total[:-1], int(total[-1])


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, per_label: int = EXAMPLES_PER_LABEL, id_col: str = "doc_id",
    text_col: str = "text", label_col: str = "toxic",
) -> ExampleIndex | None:
    """Index about ``per_label`` labelled texts of each label; None if no text with words has a label.

    ``labels`` holds an id and a label of 0 or 1; rows with a null in either are ignored. The share of label 1 is
    counted over all labels, and how rare a word is over all of ``docs``.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    prior = labels.agg(F.avg("label")).first()[0]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample's size is bounded, so its ids can go to every task.
    sample = texts.join(F.broadcast(labelled_sample(labels, "id", "label", per_label)), "id")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, begins = word_hashes(batch.column("text"), LETTERS)
            found = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(begins[:-1], begins[1:], strict=True)]
            packed = [binary_array([f[i].astype(np.uint64).tobytes() for f in found]) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), *packed], names=["id", "label", "words", "counts"]
            )

    rows = sample.select("id", "label", "text").mapInArrow(task, "id long, label int, words binary, counts binary")
    rows = rows.filter(F.octet_length("words") > 0).toArrow().sort_by("id")
    if rows.num_rows == 0:
        return None
    found = [np.frombuffer(w, np.uint64) for w in rows["words"].to_pylist()]
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint64).astype(np.int64)
    words, word = np.unique(np.concatenate(found), return_inverse=True)
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    frequencies, n = _document_frequencies(texts, words)
    idf = np.log((1 + n) / (1 + frequencies)) + 0.05
    label = rows["label"].to_numpy().astype(np.float64)
    return build_index(words, idf, row, word, counts, rows["id"].to_numpy(), label, prior)


def score_toxicity(
    docs: DataFrame, index: ExampleIndex | None, text_col: str = "text", neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add score (0 to 1), predicted (1 from a score of 0.7) and evidence, the nearest examples with their similarity.

    A text without known words, null and empty ones included, gets the overall share of label 1 and no evidence;
    without an index every score is 0. Columns of ``docs`` with these names are replaced; all others are kept.
    """
    own = ("score", "predicted", "evidence")
    docs = docs.select(*[docs[c] for c in docs.columns if c not in own])
    kind = "struct<score: double, evidence: array<struct<example: bigint, similarity: double, label: int>>>"

    @F.pandas_udf(kind)
    def scored(texts: pd.Series) -> pd.DataFrame:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], names=["text"])
        scores, evidence = [], []
        for part in slices(iter([batch]), "text"):
            similar, who = nearest(index, part.column("text"), neighbours)
            # A copy of an example outvotes all texts that are merely similar.
            votes = similar**2 / (1.05 - similar)
            voted = (votes * index.labels[who]).sum(1) + PRIOR_WEIGHT * index.prior
            scores += (voted / (votes.sum(1) + PRIOR_WEIGHT)).tolist()
            for row, numbers in zip(similar, who, strict=True):
                evidence.append(
                    [
                        {"example": int(index.ids[j]), "similarity": float(s), "label": int(index.labels[j])}
                        for s, j in zip(row, numbers, strict=True)
                        if s > 0
                    ]
                )
        return pd.DataFrame({"score": scores, "evidence": evidence})

    if index is None:
        found = F.lit(None).cast(kind)
    else:
        found = scored(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.withColumn("_found", found)
    score = F.coalesce("_found.score", F.lit(0.0))
    return rows.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        score.alias("score"),
        (score >= THRESHOLD).cast("int").alias("predicted"),
        F.coalesce("_found.evidence", F.array()).cast(kind.split("evidence: ")[1][:-1]).alias("evidence"),
    )
