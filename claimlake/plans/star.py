"""Loading the claims star schema: a first full load and incremental merges.

A warehouse is a folder with one Parquet table per star-schema table, also
registered in the session catalog under ``insurance_dw``. Dimensions are
always written before the fact, so a reader never sees a fact key without its
dimension row.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import contract as C
from claimlake.operators import warehouse as W
from claimlake.operators.keys import dense_keys
from claimlake.plans.jobs import read_written
from claimlake.session import checkpoint, computed_once, present_texts, stored
from claimlake.sources.id_table import IdTable

TABLES = ("dim_date", "dim_policy", "dim_vehicle", "dim_location", "fact_claim")

# Column definitions of the five tables, in the declared order.
DDL = {
    "dim_date": "date_key INT, full_date DATE, year_number SMALLINT, quarter_number SMALLINT, month_number SMALLINT, "
    "month_name STRING, day_number SMALLINT",
    "dim_policy": "policy_key BIGINT, policy_id STRING, effective_from TIMESTAMP",
    "dim_vehicle": "vehicle_key BIGINT, vehicle_id STRING, effective_from TIMESTAMP",
    "dim_location": "location_key BIGINT, city STRING, country_code STRING",
    "fact_claim": "claim_key BIGINT, claim_id STRING, policy_key BIGINT, vehicle_key BIGINT, accident_date_key INT, "
    "event_date_key INT, location_key BIGINT, event_timestamp TIMESTAMP, claim_type STRING, claim_status STRING, "
    "claim_amount DECIMAL(16,2), paid_amount DECIMAL(16,2), source_system STRING, loaded_at TIMESTAMP",
}

LOADED_COLUMNS = (
    "claim_key", "claim_id", "policy_key", "policy_id", "vehicle_key", "vehicle_id", "location_key", "city",
    "accident_date_key", "event_date_key", "event_timestamp", "claim_type", "claim_status", "claim_amount",
    "paid_amount", "source_system", "loaded_at",
)


def create_star_schema(spark: SparkSession, root: str, namespace: str = C.WAREHOUSE_NAMESPACE) -> None:
    """Create the namespace and the five tables if absent and let them show the data at ``root``; safe to repeat."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION '{root}'")
    for name in TABLES:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({DDL[name]}) USING parquet LOCATION '{root}/{name}'"
        )
        spark.sql(f"ALTER TABLE {namespace}.{name} SET LOCATION '{root}/{name}'")


def read_warehouse(spark: SparkSession, root: str, names=TABLES) -> dict[str, DataFrame]:
    return {name: spark.read.schema(DDL[name]).parquet(f"{root}/{name}") for name in names}


def _ordered(df: DataFrame, name: str) -> DataFrame:
    cols = [c.strip().split(" ")[0] for c in re.split(r",(?![^()]*\))", DDL[name])]
    return df.select(*cols)


def _write(df: DataFrame, root: str, name: str, mode: str) -> None:
    out = _ordered(df, name)
    if name == "fact_claim":
        # Cluster fact files by event date, then policy, so date-range reads skip
        # files by min/max statistics (the role the row store's indexes played).
        # The claim key lets a busy day or policy spread over several tasks.
        out = out.repartitionByRange("event_date_key", "policy_key", "claim_key").sortWithinPartitions("event_date_key", "policy_key")
    out.write.mode(mode).parquet(f"{root}/{name}")


def with_load_violations(rows: DataFrame, as_of) -> DataFrame:
    """Add ``_violations``: the declared constraints a fact-ready row would break.

    Checked before any key exists: text limits of the fact and of the ids the
    dimensions will hold, money that fits ``decimal(16,2)`` and the amount
    checks. One projection; the row itself rides along in a struct.
    """
    skip = {"not_null:claim_key", "not_null:policy_key", "not_null:vehicle_key", "not_null:location_key"}
    checks = [(n, c) for n, c in W.row_constraints("fact_claim", W.FACT_COLUMNS) if n not in skip]
    checks += [
        ("max_length:policy_id", F.coalesce(F.char_length("policy_id") > 64, F.lit(False))),
        ("max_length:vehicle_id", F.coalesce(F.char_length("vehicle_id") > 64, F.lit(False))),
        ("max_length:city", F.coalesce(F.char_length("city") > 100, F.lit(False))),
        ("not_null:policy_id", F.col("policy_id").isNull()),
        ("not_null:vehicle_id", F.col("vehicle_id").isNull()),
        ("not_null:city", F.col("city").isNull()),
    ]
    view = rows.select(F.struct(*rows.columns).alias("_row"), *W.fact_row_columns(as_of))
    broken = present_texts(*[F.when(c, F.lit(n)) for n, c in checks])
    return computed_once(view, _violations=broken).select("_row.*", "_violations")


def load_star_schema(spark: SparkSession, rows: DataFrame, root: str, as_of) -> DataFrame:
    """First load of an empty warehouse from fact-ready rows (one per claim_id).

    Creates the tables, writes the four dimensions, then the fact, then the
    per-check integrity summary (``violations``) and the rows refused by the
    constraints with their reasons (``rejected``). Returns the loaded fact
    with its natural ids, read back from the written tables.
    """
    create_star_schema(spark, root)
    tagged = checkpoint(with_load_violations(rows, as_of))
    good = tagged.filter(F.size("_violations") == 0).drop("_violations")
    tagged.filter(F.size("_violations") > 0).select("claim_id", "_violations").write.mode("overwrite").parquet(
        f"{root}/rejected"
    )
    dims = {
        "dim_date": W.build_dim_date(good),
        "dim_policy": W.build_dim_policy(good, as_of),
        "dim_vehicle": W.build_dim_vehicle(good, as_of),
        "dim_location": W.build_dim_location(good),
    }
    for name, df in dims.items():
        _write(df, root, name, "overwrite")
    written = read_warehouse(spark, root, ("dim_policy", "dim_vehicle", "dim_location"))
    fact = W.build_fact_claim(good, written["dim_policy"], written["dim_vehicle"], written["dim_location"], as_of)
    _write(fact, root, "fact_claim", "overwrite")
    report_integrity(spark, root)
    return loaded_fact(spark, root)


def report_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Run all integrity checks on the written tables and store the per-check summary."""
    t = read_warehouse(spark, root)
    constraints = W.check_row_constraints(t)
    unique = W.check_unique_keys(t)
    orphans = W.check_foreign_keys(t["fact_claim"], t)
    summary = W.integrity_report(constraints, unique, orphans)
    summary.write.mode("overwrite").parquet(f"{root}/violations")
    return spark.read.parquet(f"{root}/violations")


def loaded_fact(spark: SparkSession, root: str) -> DataFrame:
    t = read_warehouse(spark, root)
    out = (
        t["fact_claim"]
        .join(t["dim_policy"].select("policy_key", "policy_id"), "policy_key", "left")
        .join(t["dim_vehicle"].select("vehicle_key", "vehicle_id"), "vehicle_key", "left")
        .join(t["dim_location"].select("location_key", "city"), "location_key", "left")
    )
    return out.select(*LOADED_COLUMNS)


def _quarantine_repeats(dupes: DataFrame, batch: DataFrame, root: str, as_of) -> None:
    """Store the repeats of a batch's first run; later runs of the same rows add nothing.

    Runs before any claim is inserted, so a run that broke off is repeated with the same repeats.
    """
    row_hash = F.xxhash64(*batch.columns)
    parts = batch.agg(F.count("*"), F.bit_xor(row_hash), F.sum(F.pmod(row_hash, F.lit(1 << 31)))).first()
    name = "-".join(f"{(part or 0) % (1 << 64):x}" for part in parts)
    spark = batch.sparkSession
    done = read_written(spark, f"{root}/quarantined_batches", "batch string")
    if done is not None and not done.filter(F.col("batch") == name).isEmpty():
        return
    rows = dupes.select(
        "claim_id", F.lit(C.DUPLICATE_CLAIM_ID).alias("reason"), F.lit(as_of).cast("timestamp").alias("quarantined_at")
    )
    rows.distinct().write.mode("overwrite").parquet(f"{root}/quarantine/batch={name}")
    spark.createDataFrame([(name,)], "batch string").write.mode("append").parquet(f"{root}/quarantined_batches")


def _loaded_claims(fact: DataFrame, root: str) -> IdTable:
    """The claim ids of the fact, bucketed by claim.

    Incremental loads keep the table up to date. Should it not match the fact, because a load broke off or the fact was
    written anew, it is built again.
    """
    known = IdTable(fact.sparkSession, f"{root}/loaded_claims")
    digest = (F.count(F.lit(1)), F.bit_xor(F.xxhash64("claim_id")), F.sum(F.xxhash64("claim_id") % (1 << 31)))
    if known.rows().agg(*digest).first() != fact.agg(*digest).first():
        known.add(fact, "rebuilt", replace=True)
    return known


def load_incremental(spark: SparkSession, batch: DataFrame, root: str, as_of) -> DataFrame:
    """Merge a batch of fact-ready rows into the warehouse at ``root``.

    Claims already in the fact are quarantined (``quarantine``, reason
    ``duplicate_claim_id``, once however often the batch is run); the rest are inserted with keys above every
    existing key. Existing ids keep their smallest key; new ids, new cities and
    missing calendar days are appended to the dimensions first. Existing rows
    are never rewritten. Returns one row per batch claim with its outcome and
    keys. Only the batch is shuffled to find claims loaded earlier; their ids
    lie bucketed in ``loaded_claims``.
    """
    t = read_warehouse(spark, root)
    known = _loaded_claims(t["fact_claim"], root)
    # Materialised before anything is appended, so the fact table this run
    # writes can never turn its own inserts into duplicates.
    marked = stored(batch.join(known.ids().withColumn("_loaded", F.lit(True)), "claim_id", "left"), "batch")
    batch = marked.select(*batch.columns)
    fresh = marked.filter(F.col("_loaded").isNull()).drop("_loaded")
    dupes = marked.filter("_loaded").drop("_loaded")

    policy = W.surrogate_keys(fresh, t["dim_policy"], "policy_id", "policy_key")
    vehicle = W.surrogate_keys(fresh, t["dim_vehicle"], "vehicle_id", "vehicle_key")
    location = W.surrogate_keys(fresh, t["dim_location"], "city", "location_key")
    policy, vehicle, location = checkpoint(policy), checkpoint(vehicle), checkpoint(location)

    used_days = fresh.select(F.col("accident_dt").alias("full_date")).unionByName(
        fresh.select(F.col("event_date").alias("full_date"))
    ).filter(F.col("full_date").isNotNull())
    missing_days = used_days.join(t["dim_date"].select("full_date"), "full_date", "left_anti")
    bounds = missing_days.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")).filter(F.col("lo").isNotNull())
    span = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("full_date"))
    new_days = checkpoint(W.calendar_rows(span.join(t["dim_date"].select("full_date"), "full_date", "left_anti")))

    new_policy = policy.filter("is_new").select("policy_key", "policy_id", F.lit(as_of).cast("timestamp").alias("effective_from"))
    new_vehicle = vehicle.filter("is_new").select("vehicle_key", "vehicle_id", F.lit(as_of).cast("timestamp").alias("effective_from"))
    new_location = location.filter("is_new").select("location_key", "city", F.lit(C.DEFAULT_COUNTRY).alias("country_code"))

    top_claim = t["fact_claim"].agg(F.coalesce(F.max("claim_key"), F.lit(0)).cast("long")).first()[0]
    claim_keys = dense_keys(fresh.select("claim_id"), "claim_id", "claim_key", top_claim)
    facts = (
        W.fact_rows(fresh, as_of)
        .join(policy.select("policy_id", "policy_key"), "policy_id", "left")
        .join(vehicle.select("vehicle_id", "vehicle_key"), "vehicle_id", "left")
        .join(location.select("city", "location_key"), "city", "left")
        .join(claim_keys, "claim_id", "left")
    )
    facts = stored(facts.select(*W.FACT_COLUMNS), "new-facts")

    _quarantine_repeats(dupes, batch, root, as_of)
    _write(new_days, root, "dim_date", "append")
    _write(new_policy, root, "dim_policy", "append")
    _write(new_vehicle, root, "dim_vehicle", "append")
    _write(new_location, root, "dim_location", "append")
    _write(facts, root, "fact_claim", "append")
    known.add(facts, "incremental")

    inserted = facts.select(
        "claim_id", F.lit("inserted").alias("outcome"), "claim_key", "policy_key", "vehicle_key", "location_key"
    )
    duplicate = dupes.select(
        "claim_id",
        F.lit("duplicate").alias("outcome"),
        *[F.lit(None).cast("long").alias(c) for c in ("claim_key", "policy_key", "vehicle_key", "location_key")],
    )
    return reduce(DataFrame.unionByName, [inserted, duplicate])


def copy_warehouse(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> None:
    """Write a set of star-schema tables to ``root`` as the state later loads start from."""
    create_star_schema(spark, root)
    for name, df in tables.items():
        _write(df, root, name, "overwrite")
