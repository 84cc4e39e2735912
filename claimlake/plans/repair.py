"""Repair of a loaded star schema until its declared constraints hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.dates import date_of_key
from claimlake.operators import warehouse as W
from claimlake.plans import star
from claimlake.session import checkpoint

# The natural id of each dimension.
NATURAL_IDS = {"dim_policy": "policy_id", "dim_vehicle": "vehicle_id", "dim_location": "city", "dim_date": "full_date"}


def _sound(name: str, table: DataFrame) -> DataFrame:
    """Dimension rows that break no declared constraint, one for each surrogate key."""
    broken = reduce(lambda a, b: a | b, [cond for _, cond in W.row_constraints(name, W.TABLE_COLUMNS[name])])
    key, columns = W.UNIQUE_COLUMNS[name][0], W.TABLE_COLUMNS[name]
    first = F.min_by(F.struct(*columns), F.struct(NATURAL_IDS[name], *columns)).alias("row")
    return table.filter(~broken).groupBy(F.col(key).alias("_key")).agg(first).select("row.*")


def _missing_days(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar rows for days that the fact names by a real date key and the calendar lacks."""
    used = fact.select(F.explode(F.array("accident_date_key", "event_date_key")).alias("date_key")).distinct()
    days = used.select(date_of_key(F.col("date_key")).alias("full_date")).filter(F.col("full_date").isNotNull())
    return W.calendar_rows(days.join(calendar, "full_date", "left_anti"))


def repair_warehouse(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write a repaired copy of a star schema to ``root``; returns what became of each fact row.

    Dimension rows that break a column constraint are dropped. Of several rows with one natural id the smallest key stays
    and fact rows move to it. Days that fact rows name are added to the calendar. A fact row then is 'constraint' if it
    breaks a column constraint, 'orphan' if one of its dimension keys still has no row, 'duplicate' if another of the
    remaining rows has its claim_id and was loaded earlier (ties: has a smaller claim_key), else 'kept'.

    ``root`` gets the five tables, ``quarantine`` with every row not kept and its outcome, and ``violations``, the integrity
    summary, which is empty. Repairing the result again changes nothing. Claim keys must be unique. The fact is never
    shuffled whole: only its distinct dimension keys and its claim ids are.
    """
    fact = tables["fact_claim"]
    sound = {name: _sound(name, tables[name]) for name in NATURAL_IDS}
    sound["dim_date"] = checkpoint(sound["dim_date"].unionByName(_missing_days(fact, sound["dim_date"])))
    moves, dims = {}, {}
    for name, table in sound.items():
        key, natural = W.UNIQUE_COLUMNS[name][0], NATURAL_IDS[name]
        stays = table.groupBy(natural).agg(F.min(key).alias("_stays"))
        moves[name] = table.join(stays, natural)
        dims[name] = moves[name].filter(F.col(key) == F.col("_stays")).drop("_stays")

    # Only keys that move or have no row matter to the fact; they are few.
    kept_keys = reduce(
        DataFrame.unionByName,
        [
            moves[name].select(
                F.lit(column).alias("column_name"), F.col(key).cast("long").alias("key_value"), F.col("_stays").cast("long").alias("_to")
            )
            for column, name, key in W.FOREIGN_KEYS
        ],
    )
    used = W.fact_dimension_keys(fact).join(kept_keys, ["column_name", "key_value"], "left")
    changes = checkpoint(used.filter(~F.col("key_value").eqNullSafe(F.col("_to"))).withColumn("_changed", F.lit(True)))
    rows, orphan = fact, F.lit(False)
    for column, _, _ in W.FOREIGN_KEYS:
        own = changes.select("column_name", "key_value", F.struct("_changed", "_to").alias(f"_{column}"))
        rows = W.with_key_facts(rows, own, column)
        orphan = orphan | (F.col(f"_{column}").isNotNull() & F.col(f"_{column}._to").isNull())
    broken = reduce(lambda a, b: a | b, [cond for _, cond in W.row_constraints("fact_claim", W.FACT_COLUMNS)])
    judged = rows.withColumn("outcome", F.when(broken, "constraint").when(orphan, "orphan"))

    loaded = F.struct("loaded_at", "claim_key")
    left = judged.filter(F.col("outcome").isNull()).groupBy("claim_id").agg(F.min(loaded).alias("_first"), F.count("*").alias("_n"))
    repeated = checkpoint(left.filter("_n > 1").select("claim_id", "_first"))
    small = repeated.limit(W.BROADCAST_ROWS + 1).count() <= W.BROADCAST_ROWS
    judged = judged.join(F.broadcast(repeated) if small else repeated, "claim_id", "left")
    later = F.col("_first").isNotNull() & (loaded != F.col("_first"))
    judged = judged.withColumn("outcome", F.coalesce("outcome", F.when(later, "duplicate"), F.lit("kept")))

    kept = F.col("outcome") == "kept"
    moved = {c: F.coalesce(F.col(f"_{c}._to"), F.col(c)).cast(fact.schema[c].dataType).alias(c) for c, _, _ in W.FOREIGN_KEYS}
    star.copy_warehouse(spark, dims | {"fact_claim": judged.filter(kept).select(*[moved.get(c, c) for c in W.FACT_COLUMNS])}, root)
    judged.filter(~kept).select(*W.FACT_COLUMNS, "outcome").write.mode("overwrite").parquet(f"{root}/quarantine")
    star.report_integrity(spark, root)

    keys = ("policy_key", "vehicle_key", "location_key")
    written = star.read_warehouse(spark, root, ("fact_claim",))["fact_claim"]
    refused = spark.read.parquet(f"{root}/quarantine")
    return written.select("claim_key", "claim_id", F.lit("kept").alias("outcome"), *keys).unionByName(
        refused.select("claim_key", "claim_id", "outcome", *[F.lit(None).cast("long").alias(k) for k in keys])
    )
