"""A corpus pipeline from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written as Parquet before the next stage reads
it. All but the last return the columns of ``documents``.

Ids name documents: a stage treats rows that share one as a single document, and keeps rows with a null id, which are
compared with nothing. Empty tables pass through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.common import read_table
from claimlake.llm.curve_packing import pack_along_curve
from claimlake.llm.language_id import UNKNOWN, identify_languages, learn_languages
from claimlake.llm.line_dedup import remove_similar_lines
from claimlake.llm.ngram_jaccard_join import ngram_jaccard_join
from claimlake.llm.pii_surrogates import replace_entities
from claimlake.session import fresh_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# A text whose languages all get nearly even chances is in none of four learned ones. Held-out texts of those score
# higher, mixed ones included.
LEAST_SCORE = 0.27


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with the length of the text as it is now."""
    size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", size).select(COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, null texts included, and those whose language the classifier cannot tell."""
    found = identify_languages(docs, learn_languages(docs))
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and documents of which nothing else is left.

    Of equal lines the one with the smallest id stays, then the one with the smallest line number.
    """
    left = remove_similar_lines(docs)
    return _documents(left.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; null and empty texts have no copies."""
    components = ngram_jaccard_join(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(components, "doc_id", "left_anti").select(COLUMNS)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data; texts without any, null ones included, stay as they are."""
    return _documents(replace_entities(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into training sequences, similar ones next to each other; null texts are one token."""
    return pack_along_curve(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
