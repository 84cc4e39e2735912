"""A seeded, distributed source of valid synthetic claim events.

Rows come from ``spark.range``; every random draw is a hash of (seed, row,
field), so the output is identical at any partitioning and on any cluster
size. Distributions follow the claim contract: 180 days of accidents from
2026-01-01, events 0-4 days and up to a day of seconds later, amounts
uniform from 1,000 to 250,000, paid amounts only for approved or paid claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.contract import CLAIM_FIELDS, CLAIM_TYPES, STATUSES
from claimlake.functions.identifiers import hashed_identifier

# The generator's towns and source systems.
CITIES = ("Istanbul", "Ankara", "Izmir", "Kocaeli", "Bursa", "Antalya")
SOURCE_SYSTEMS = ("MOBILE", "AGENCY", "CALL_CENTER", "PARTNER_API")

_TWO_53 = float(2**53)


def _uniform(seed: int, field: str) -> Column:
    """A uniform draw in [0, 1) from (seed, row id, field)."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(field))
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def _choice(seed: int, field: str, values) -> Column:
    idx = F.floor(_uniform(seed, field) * len(values)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def _below(seed: int, field: str, n) -> Column:
    return F.floor(_uniform(seed, field) * n).cast("long")


def generate_claims(spark: SparkSession, count: int, seed: int = 42, id_offset: int = 0, partitions: int | None = None) -> DataFrame:
    """``count`` valid claims with the eleven contract fields (amounts as doubles)."""
    ids = spark.range(id_offset, id_offset + count, numPartitions=partitions)
    people = max(1, count // 2)
    accident = F.date_add(F.lit("2026-01-01").cast("date"), _below(seed, "accident", 180).cast("int"))
    event_day = F.date_add(accident, _below(seed, "delay", 5).cast("int"))
    event_seconds = F.unix_date(event_day).cast("long") * 86400 + _below(seed, "second", 86400)
    event_time = F.concat(
        F.date_format(F.timestamp_seconds(event_seconds), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("Z")
    )
    amount = F.round(F.lit(1000.0) + _uniform(seed, "amount") * 249000.0, 2)
    status = _choice(seed, "status", STATUSES)
    paid = F.when(status.isin("APPROVED", "PAID"), F.round(_uniform(seed, "paid") * amount, 2)).otherwise(F.lit(0.0))
    return ids.select(
        hashed_identifier("clm", F.col("id")).alias("claim_id"),
        hashed_identifier("pol", _below(seed, "policy", people)).alias("policy_id"),
        hashed_identifier("veh", _below(seed, "vehicle", people)).alias("vehicle_id"),
        event_time.alias("event_time"),
        F.date_format(accident, "yyyy-MM-dd").alias("accident_date"),
        _choice(seed, "claim_type", CLAIM_TYPES).alias("claim_type"),
        status.alias("status"),
        amount.alias("claim_amount"),
        paid.alias("paid_amount"),
        _choice(seed, "city", CITIES).alias("city"),
        _choice(seed, "source_system", SOURCE_SYSTEMS).alias("source_system"),
    )


def as_landed_lines(claims: DataFrame, feed_file: str = "generated/claims.jsonl") -> DataFrame:
    """Generated claims as landed JSON lines, fields in contract order."""
    return claims.select(
        F.lit(feed_file).alias("feed_file"),
        (F.monotonically_increasing_id() + 1).alias("line_number"),
        F.current_timestamp().alias("received_at"),
        F.to_json(F.struct(*[F.col(c) for c in CLAIM_FIELDS])).alias("line"),
    )
