"""Repair of quarantined claims and their reload into the curated data."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import contract as C
from claimlake.operators import curate as CU
from claimlake.operators import rules
from claimlake.operators.dedup import arrival_position
from claimlake.plans import jobs
from claimlake.session import checkpoint
from claimlake.sources import feed
from claimlake.sources.id_table import IdTable

RESULT_COLUMNS = ("feed_file", "line_number", "claim_id", "claim_type", "status", "outcome", "reasons")
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def repaired_code(name: str) -> Column:
    """A code field without white space at its ends and in capitals, if the record holds it as a JSON string."""
    is_text = F.schema_of_variant(F.try_element_at("_record", F.lit(name))) == "STRING"
    plain = F.translate(F.regexp_replace(name, r"^[ \t\r\n]+|[ \t\r\n]+\z", ""), _LOWER, _UPPER)
    return F.when(is_text, plain).otherwise(F.col(name))


def checked_again(lines: DataFrame) -> DataFrame:
    """Landed lines with repaired type and status and the reasons that still hold: the contract's, or the one of triage."""
    records = feed.raw_records(lines)
    repaired = records.select(
        *[repaired_code(c).alias(c) if c in ("claim_type", "status") else c for c in records.columns]
    )
    checked = rules.with_validation(repaired.drop("_record", "_texts", "extra_json"))
    curated = CU.curate_accepted(CU.with_rounded_amounts(checked))
    late = F.when(F.col("quality_reason").isNotNull(), F.array("quality_reason")).otherwise(F.array().cast("array<string>"))
    return curated.withColumn("reasons", F.when(F.col("valid"), late).otherwise(F.col("reasons")))


def reload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Repair the rejected records that a backfill at ``root`` quarantined and load those that now pass.

    Only claim types and statuses wrong in case or surrounding white space are repaired. A record that passes both rule
    sets is 'reloaded', unless its claim was accepted before or an earlier record of it passes as well ('duplicate'); all
    others are 'rejected'. Reloaded claims are appended to the curated data, and the rest of the quarantine is written anew
    as whole lines. One last small file makes both count at once: a run that was broken off before it changes nothing, and
    one that is repeated after it finds nothing more to load. Runs must not overlap.

    Returns one row per examined record. Repeats of accepted claims are not examined; they stay in the quarantine.
    """
    current = jobs.finished_batches(spark, root, quarantine=True) or []
    quarantine = jobs.read_written(spark, f"{root}/quarantine")
    if quarantine is None:
        raise ValueError(f"no quarantine below {root}")
    quarantine = quarantine.filter(F.col("batch_id").isin(current)).drop("batch_id")
    repeats = F.col("reasons") == F.array(F.lit(C.DUPLICATE_CLAIM_ID))
    rejected = F.col("quality_reason").isNull() & ~repeats

    known = IdTable(spark, f"{root}/accepted_ids")
    accepted = known.ids(F.col("batch_id").isin(jobs.finished_batches(spark, root) or []))
    checked = checkpoint(checked_again(quarantine.filter(rejected).select(*jobs.QUARANTINE_KEY)))
    passing = checked.filter(F.size("reasons") == 0)
    firsts = passing.groupBy("claim_id").agg(F.min(arrival_position()).alias("_first")).join(accepted, "claim_id", "left_anti")
    judged = checked.join(firsts, "claim_id", "left")
    outcome = (
        F.when(F.size("reasons") > 0, "rejected").when(arrival_position() == F.col("_first"), "reloaded").otherwise("duplicate")
    )
    judged = checkpoint(judged.withColumn("outcome", outcome).drop("_first"))

    batch = f"reload-{uuid.uuid4().hex[:12]}"
    reloaded = judged.filter(F.col("outcome") == "reloaded")
    rows = reloaded.select(*CU.CURATED_COLUMNS)
    rows.write.partitionBy("event_year", "event_month").parquet(f"{root}/curated/batch_id={batch}")
    known.add(reloaded, batch)
    # Repeats keep no reason of their own, so that they are looked at again when their claim is not loaded after all.
    left = judged.filter(F.col("outcome") != "reloaded").select(
        *jobs.QUARANTINE_KEY, "claim_id", "reasons", F.lit(None).cast("string").alias("quality_reason")
    )
    left.unionByName(quarantine.filter(~rejected)).write.parquet(f"{root}/quarantine/batch_id={batch}")
    jobs.finish_batch(spark, root, [None], batch, tuple(current))
    return judged.select(*RESULT_COLUMNS)
