"""Each corpus operator over a folder of tables, with production parameters and results reduced to ids and digests.

Tokenizer files are read from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.benchmark_decontamination import find_benchmark_passages
from claimlake.llm.common import crc32_remainder, read_table
from claimlake.llm.curve_packing import pack_along_curve
from claimlake.llm.language_id import identify_languages, learn_languages
from claimlake.llm.line_dedup import remove_similar_lines
from claimlake.llm.ngram_jaccard_join import ngram_jaccard_join
from claimlake.llm.nn_descent import near_duplicate_vectors
from claimlake.llm.pii_surrogates import replace_entities
from claimlake.llm.tokenizer_alignment import align_tokenizers
from claimlake.llm.toxicity import learn_toxicity, score_toxicity
from claimlake.llm.warc import archived_pages
from claimlake.llm.word_table_bpe import TOKENIZER_FILE, encode_and_decode


def ngram_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate documents by shared five-word shingles: set size and component of each."""
    return ngram_jaccard_join(read_table(spark, sf_dir, "documents"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    coded = encode_and_decode(read_table(spark, sf_dir, "documents"), path)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def web_archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payload size, digest and record type of each page after writing and reading web archives."""
    records = archived_pages(read_table(spark, sf_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def lines_after_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without lines that repeat an earlier one: kept text, and how many lines went."""
    return remove_similar_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "text", "n_lines", "removed_lines"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of each document; a fifth of them, dealt by id, is never learned from."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", crc32_remainder(F.col("doc_id"), 5) == 0)
    network = learn_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs, network).select("doc_id", "held_out", "lang_pred", "score")


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate embeddings: direct links, component, and the one vector to keep of each component."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def documents_without_pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with its personal data replaced by surrogates, and how many entities were found."""
    return replace_entities(read_table(spark, sf_dir, "documents")).select("doc_id", "text", "n_entities")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of each document; a third of them, dealt by id, is never learned from."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", crc32_remainder(F.col("doc_id"), 3) == 1)
    labels = read_table(spark, sf_dir, "labels").filter(crc32_remainder(F.col("doc_id"), 3) != 1)
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select("doc_id", "held_out", "score", "predicted", "evidence")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 2048 tokens."""
    pieces = pack_along_curve(read_table(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that lie in a ten-word passage of a benchmark text, and the items they come from."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, with corpus-wide counts of linked ids."""
    return align_tokenizers(read_table(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])
