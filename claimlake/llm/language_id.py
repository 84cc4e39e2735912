"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths slide over a window's embedded bytes, each keeps
its strongest response, and a softmax turns the responses into a probability per language. A text's probabilities are
the mean over all of its windows. The network is trained in numpy on windows of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import labelled_sample, slices
from claimlake.llm.hashing import text_bytes

UNKNOWN = "und"
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
# A multiple of every width. The last bytes of a window stay empty, so that no filter reaches into the next one.
WINDOW = 252
TEXT_IN_WINDOW = WINDOW - max(WIDTHS)
# Training uses about this many documents of each language, with all of their windows.
DOCUMENTS_PER_LANGUAGE = 500
EPOCHS = 3
# Text in one step of prediction.
STEP_BYTES = 1 << 18


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray  # (256, EMBEDDING)
    filters: list[np.ndarray]  # for each width: (width * EMBEDDING, FILTERS)
    bias: np.ndarray  # (len(WIDTHS) * FILTERS,)
    output: np.ndarray  # (len(WIDTHS) * FILTERS + 1, languages)

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.bias, self.output]


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in lower case, cut into rows of WINDOW bytes, and each text's number of rows (at least one)."""
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    sizes = np.diff(offsets)
    rows = np.maximum(1, -(-sizes // TEXT_IN_WINDOW))
    first = np.cumsum(rows) - rows
    out = np.zeros((int(rows.sum()), WINDOW), np.uint8)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    row, column = np.divmod(place, TEXT_IN_WINDOW)
    out[np.repeat(first, sizes) + row, column] = data
    return out, rows


def _strongest(net: ByteNetwork, rows: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each filter's largest response in each window and, if asked for, its position."""
    n = len(rows)
    # A filter of width w meets positions p, p + w, ... as the rows of one matrix; no patches are copied.
    flat = np.concatenate([net.embedding[rows.ravel()].ravel(), np.zeros(max(WIDTHS) * EMBEDDING, np.float32)])
    best, places = [], []
    for width, weights in zip(WIDTHS, net.filters, strict=True):
        top = at = None
        for phase in range(width):
            part = flat[phase * EMBEDDING :][: n * WINDOW * EMBEDDING].reshape(-1, width * EMBEDDING)
            response = (part @ weights).reshape(n, WINDOW // width, FILTERS)[:, :-1]
            if where:
                step = response.argmax(1)
                high = np.take_along_axis(response, step[:, None], 1)[:, 0]
                place = step * width + phase
                at = place if at is None else np.where(high > top, place, at)
            else:
                high = response.max(1)
            top = high if top is None else np.maximum(top, high)
        best.append(top)
        places.append(at)
    return np.concatenate(best, 1), np.concatenate(places, 1) if where else None


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def probabilities(net: ByteNetwork, rows: np.ndarray) -> np.ndarray:
    hidden = np.maximum(_strongest(net, rows)[0] + net.bias, 0)
    return _softmax(hidden @ net.output[:-1] + net.output[-1])


def text_probabilities(net: ByteNetwork, texts: pa.Array) -> np.ndarray:
    """The mean over each text's windows. A very long text's windows are taken in steps."""
    cut, counts = windows(texts)
    found = np.concatenate([probabilities(net, cut[i : i + 2048]) for i in range(0, len(cut), 2048)])
    return np.add.reduceat(found, np.cumsum(counts) - counts) / counts[:, None]


def _gradients(net: ByteNetwork, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    response, places = _strongest(net, rows, where=True)
    hidden = np.maximum(response + net.bias, 0)
    error = _softmax(hidden @ net.output[:-1] + net.output[-1])
    error[np.arange(len(rows)), labels] -= 1
    error /= len(rows)
    back = (error @ net.output[:-1].T) * (hidden > 0)
    embedding, filters = np.zeros_like(net.embedding), []
    for k, (width, weights) in enumerate(zip(WIDTHS, net.filters, strict=True)):
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        # Only the strongest position of each filter passes the error on.
        seen = rows[np.arange(len(rows))[:, None, None], places[:, own, None] + np.arange(width)]
        patches = net.embedding[seen].reshape(len(rows), FILTERS, width * EMBEDDING)
        filters.append(np.einsum("bf,bfk->kf", back[:, own], patches))
        np.add.at(embedding, seen, (back[:, own, None] * weights.T).reshape(*seen.shape, EMBEDDING))
    output = np.concatenate([hidden.T @ error, error.sum(0, keepdims=True)])
    return [embedding, *filters, back.sum(0), output]


def train(rows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = EPOCHS) -> ByteNetwork:
    """Fit a network to windows and their language numbers with Adam."""
    random = np.random.default_rng(1)
    normal = lambda *shape: random.standard_normal(shape).astype(np.float32)
    hidden = len(WIDTHS) * FILTERS
    net = ByteNetwork(
        languages,
        normal(256, EMBEDDING),
        [normal(w * EMBEDDING, FILTERS) / np.float32(np.sqrt(w * EMBEDDING)) for w in WIDTHS],
        np.zeros(hidden, np.float32),
        normal(hidden + 1, len(languages)) / np.float32(np.sqrt(hidden)),
    )
    means, squares = ([np.zeros_like(p) for p in net.parameters()] for _ in range(2))
    step = 0
    for _ in range(max(epochs, -(-600 * 64 // max(len(rows), 1)))):  # few windows are seen more often
        order = random.permutation(len(rows))
        for i in range(0, len(rows), 64):
            step += 1
            batch = order[i : i + 64]
            for p, g, m, s in zip(net.parameters(), _gradients(net, rows[batch], labels[batch]), means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-7)
    return net


def learn_languages(
    labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE, id_col: str = "doc_id", text_col: str = "text",
    lang_col: str = "lang",
) -> ByteNetwork | None:
    """Train on all windows of about ``per_language`` texts of each language; None if no labelled text has a letter."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = labelled_sample(rows, "id", "lang", per_language)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            cut, counts = windows(batch.column("text"))
            owner = np.repeat(np.arange(len(counts)), counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(owner)), pa.array([w.tobytes() for w in cut], pa.binary())],
                names=["lang", "bytes"],
            )

    table = sample.select("text", "lang").mapInArrow(task, "lang string, bytes binary").orderBy("lang", "bytes").toArrow()
    if table.num_rows == 0:
        return None
    languages, labels = np.unique(np.array(table["lang"].to_pylist(), object).astype(str), return_inverse=True)
    cut = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return train(cut, labels, languages.tolist())


def identify_languages(docs: DataFrame, net: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score, the mean probability of that language over all windows of the text.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a trained network. Columns
    of ``docs`` with these two names are replaced; all others are kept.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*[docs[c] for c in columns])
    if net is None:
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = [], []
            batch = pa.RecordBatch.from_arrays([texts], names=["text"])
            for part in slices(iter([batch]), "text", STEP_BYTES):
                means = text_probabilities(net, part.column("text"))
                best = means.argmax(1)
                names += [net.languages[i] for i in best]
                scores.append(means[np.arange(len(best)), best].astype(float).clip(0, 1))
            found = [pa.array(names, pa.string()), pa.array(np.concatenate([np.empty(0), *scores]))]
            yield pa.StructArray.from_arrays(found, names=["lang_pred", "score"])

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = F.when(has_letter, predicted(F.coalesce(F.col(text_col), F.lit(""))))
    rows = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return rows.select(
        *[F.col("row").getField(c).alias(c) for c in columns],
        F.coalesce("found.lang_pred", F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce("found.score", F.lit(0.0)).alias("score"),
    )
