"""Helpers shared by the corpus operators: stored intermediate tables and bounded text slices."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.hashing import text_bytes
from claimlake.session import stored as stored

# Text that one vectorized step holds at a time; a longer text is a step of its own.
SLICE_BYTES = 1 << 21


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def release_memory() -> None:
    """Give freed memory back to the system. Spark keeps Python workers, and what they hold counts for the executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the text column of each holds about ``limit`` bytes at most.

    Memory is released when the batches end.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
    release_memory()


def binary_array(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())


def share_below(id_column: Column, share: Column) -> Column:
    """Whether a row is in a repeatable random share of all rows, chosen by its id."""
    return F.pmod(F.xxhash64(id_column, F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30)


def labelled_sample(rows: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label at most, the same ones on every run."""
    counts = rows.groupBy(label_col).agg(F.count("*").alias("rows_of_label"))
    sized = rows.join(F.broadcast(counts), label_col)
    return sized.filter(share_below(F.col(id_col), per_label / F.col("rows_of_label"))).drop("rows_of_label")


def crc32_remainder(id_column: Column, divisor: int) -> Column:
    """CRC-32 of an id written as text, modulo ``divisor``: how documents are dealt into folds."""
    return F.crc32(id_column.cast("string").cast("binary")) % divisor


# A key with at least one in so many rows is frequent, so there are at most as many frequent keys.
FREQUENT_KEYS = 1000


def join_spread(rows: DataFrame, facts: DataFrame, key: str, spread: int = 64) -> DataFrame:
    """``rows`` left joined with ``facts``, which has at most one row per ``key``; frequent keys go to many tasks.

    The rows of a frequent key are dealt into ``spread`` shares and its facts are repeated for each. Which keys are
    frequent is a table of bounded size at any number of rows.
    """
    counts = stored(rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows")), "key-counts")
    total = counts.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    frequent = counts.filter((F.col("_rows") > spread) & (F.col("_rows") * FREQUENT_KEYS >= total)).select(
        key, F.lit(True).alias("_frequent")
    )
    dealt = F.when(F.col("_frequent"), F.pmod(F.xxhash64(*rows.columns), F.lit(spread))).otherwise(0).cast("int")
    shares = F.when(F.col("_frequent"), F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    left = rows.join(F.broadcast(frequent), key, "left").withColumn("_share", dealt).drop("_frequent")
    right = facts.join(F.broadcast(frequent), key, "left").withColumn("_share", F.explode(shares)).drop("_frequent")
    return left.join(right, [key, "_share"], "left").drop("_share")
