"""Surrogate keys that are dense, repeatable and assigned without a single-task window.

New natural ids are range-partitioned and sorted, then checkpointed so the
partition layout is fixed. Each partition's row count, prefix-summed over the
(few) partitions, gives its first key; a row's key is that offset plus its
position in the partition. The result equals ``row_number() OVER (ORDER BY id)``
plus the starting value, whatever the partition boundaries were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.session import checkpoint


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dense_keys(ids: DataFrame, id_col: str, key_col: str, start=0, carry: bool = False) -> DataFrame:
    """One row per distinct non-null ``id_col`` with ``key_col`` = start + rank by id.

    ``start`` is an int or a one-value Column expression (a current maximum key).
    With ``carry`` the other columns ride along (ids must then be unique), so
    a table gets its keys without joining them back.
    """
    source = ids if carry else ids.select(id_col).distinct()
    ranged = source.filter(F.col(id_col).isNotNull()).repartitionByRange(_partitions(ids), id_col)
    fixed = checkpoint(ranged.sortWithinPartitions(id_col))
    others = [c for c in fixed.columns if c != id_col]
    placed = fixed.select(
        id_col,
        *others,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    start_col = start if not isinstance(start, int) else F.lit(start)
    keyed = placed.join(F.broadcast(offsets), "_part")
    return keyed.select(id_col, *others, (start_col + F.col("_offset") + F.col("_pos") + 1).cast("long").alias(key_col))
