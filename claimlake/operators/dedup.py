"""Deduplication by claim_id: first-valid for the contract, repeatable survivor for curation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake import contract as C


def arrival_position() -> Column:
    """Arrival order of a line: received time, then file, then line number."""
    return F.struct(*[F.col(c) for c in C.ARRIVAL_ORDER])


def with_disposition(
    validated: DataFrame,
    scope: tuple[str, ...] = (),
    accepted_before: DataFrame | None = None,
    skew_safe: bool = False,
) -> DataFrame:
    """Add ``disposition`` and rewrite ``reasons`` in arrival order, per claim_id.

    The first valid row of a claim_id is accepted; every later row of it is a
    duplicate with the single reason ``duplicate_claim_id``. Invalid rows before
    it keep their own reasons. ``scope`` columns (a run date, say) restart
    deduplication per value. ``accepted_before`` holds claim_ids an earlier run
    accepted: all their rows here are duplicates.

    One shuffle by claim_id feeds a window minimum, so the (expensive) parsed
    records are computed once. Rows without a usable claim_id can never be
    valid; each gets a key of its own, so they spread over tasks instead of
    forming one hot null key.

    With ``skew_safe`` a claim_id holding a large share of all rows is split
    over tasks instead (see :func:`_disposition_by_join`), at the price of
    evaluating the parsed records twice.
    """
    if skew_safe:
        return _disposition_by_join(validated, scope, accepted_before)
    usable = F.col("claim_id").isNotNull() & (F.col("claim_id") != "")
    own_key = F.concat(F.lit("\u0000"), F.col("feed_file"), F.lit("\u0000"), F.col("line_number").cast("string"))
    keyed = validated.withColumn("_group", F.when(usable, F.col("claim_id")).otherwise(own_key))
    seen = F.lit(False)
    if accepted_before is not None:
        ids = accepted_before.select(*scope, F.col("claim_id").alias("_group"), F.lit(True).alias("_seen")).distinct()
        keyed = keyed.join(ids, [*scope, "_group"], "left")
        seen = F.coalesce(F.col("_seen"), F.lit(False))
    w = Window.partitionBy(*scope, "_group")
    first_valid = F.min(F.when(F.col("valid"), arrival_position())).over(w)
    is_dup = seen | F.coalesce(arrival_position() > first_valid, F.lit(False))
    decided = keyed.withColumn("_dup", is_dup)
    disposition = (
        F.when(F.col("_dup"), F.lit(C.DUPLICATE)).when(F.col("valid"), F.lit(C.ACCEPTED)).otherwise(F.lit(C.INVALID))
    )
    reasons = F.when(F.col("_dup"), F.array(F.lit(C.DUPLICATE_CLAIM_ID))).otherwise(F.col("reasons"))
    return decided.withColumn("disposition", disposition).withColumn("reasons", reasons).select(
        *validated.columns, "disposition"
    )


def _disposition_by_join(
    validated: DataFrame, scope: tuple[str, ...], accepted_before: DataFrame | None
) -> DataFrame:
    """First-valid deduplication as a grouped minimum joined back to the rows.

    The minimum is combined map-side on a narrow projection. The join key is
    written as an expression, so the per-claim side gets a shuffle of its own
    and adaptive execution can split a hot claim_id's rows over several tasks
    (a skewed sort-merge join). Rows without a usable claim_id skip the join.
    """
    from claimlake.operators.rules import valid_only

    usable = F.col("claim_id").isNotNull() & (F.col("claim_id") != "")
    keyed = validated.filter(usable)
    unkeyed = validated.filter(~F.coalesce(usable, F.lit(False)))
    positions = valid_only(keyed).select(*scope, "claim_id", arrival_position().alias("_pos"))
    if accepted_before is not None:
        earliest = F.struct(
            F.lit(None).cast("timestamp").alias("received_at"),
            F.lit(None).cast("string").alias("feed_file"),
            F.lit(None).cast("long").alias("line_number"),
        )
        positions = positions.unionByName(accepted_before.select(*scope, "claim_id", earliest.alias("_pos")))
    first = positions.groupBy(*scope, "claim_id").agg(F.min("_pos").alias("_first_valid"))
    first = first.select(*[F.col(c).alias("_s_" + c) for c in scope], F.col("claim_id").alias("_cid"), "_first_valid")
    cond = F.col("claim_id") == F.concat(F.col("_cid"), F.lit(""))
    for c in scope:
        cond = cond & (F.col(c) == F.col("_s_" + c))
    joined = keyed.join(first, cond, "left")

    def decide(df: DataFrame, dup: Column) -> DataFrame:
        disposition = F.when(dup, F.lit(C.DUPLICATE)).when(F.col("valid"), F.lit(C.ACCEPTED)).otherwise(F.lit(C.INVALID))
        reasons = F.when(dup, F.array(F.lit(C.DUPLICATE_CLAIM_ID))).otherwise(F.col("reasons"))
        return df.withColumn("disposition", disposition).withColumn("reasons", reasons).select(
            *validated.columns, "disposition"
        )

    is_dup = F.coalesce(arrival_position() > F.col("_first_valid"), F.lit(False))
    return decide(joined, is_dup).unionByName(decide(unkeyed, F.lit(False)))


def dedup_first_valid(validated: DataFrame) -> DataFrame:
    return with_disposition(validated).select("feed_file", "line_number", "claim_id", "disposition", "reasons")


def survivor_per_claim(accepted: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Keep one row per claim_id: earliest event_timestamp (nulls last), then arrival.

    The whole row rides inside a struct minimum, so no join back is needed.
    """
    if order is None:
        order = [
            F.col("event_timestamp").isNull().alias("_ts_null"),
            F.col("event_timestamp").alias("_ts"),
            *[F.col(c).alias("_" + c) for c in C.ARRIVAL_ORDER],
        ]
    cols = accepted.columns
    best = accepted.groupBy("claim_id").agg(F.min(F.struct(*order, F.struct(*cols).alias("_row"))).alias("_best"))
    return best.select("_best._row.*")


def dedup_by_key(accepted: DataFrame) -> DataFrame:
    return survivor_per_claim(accepted).select("claim_id", "feed_file", "line_number")
