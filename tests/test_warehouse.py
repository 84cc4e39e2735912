"""Surrogate keys, loads and integrity checks on small made-up warehouses."""

import datetime as dt

from pyspark.sql import functions as F

from claimlake.contract import WAREHOUSE_NAMESPACE
from claimlake.operators import warehouse as W
from claimlake.operators.keys import dense_keys
from claimlake.plans import star
from claimlake.session import fresh_dir

AS_OF = dt.datetime(2026, 9, 1)


def test_dense_keys_equal_global_rank(spark):
    ids = spark.createDataFrame([(f"id{i % 997:04d}",) for i in range(5000)] + [(None,)], "v string")
    got = sorted((r.v, r.k) for r in dense_keys(ids, "v", "k", 100).collect())
    want = [(f"id{i:04d}", 101 + i) for i in range(997)]
    assert got == want


def test_surrogate_keys_keep_existing(spark):
    existing = spark.createDataFrame(
        [(5, "p1", AS_OF), (9, "p1", AS_OF), (7, "p2", AS_OF)], "policy_key long, policy_id string, effective_from timestamp"
    )
    incoming = spark.createDataFrame([("p1",), ("p3",), ("p4",), ("p3",), (None,)], "policy_id string")
    got = {r.policy_id: (r.policy_key, r.is_new) for r in W.surrogate_keys(incoming, existing, "policy_id", "policy_key").collect()}
    assert got == {"p1": (5, False), "p3": (10, True), "p4": (11, True)}


def test_surrogate_keys_read_the_incoming_rows_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    existing = spark.createDataFrame([(5, "p1")], "policy_key long, policy_id string")
    incoming = spark.createDataFrame([(f"p{i}",) for i in range(100)], "policy_id string").mapInArrow(counted, "policy_id string")
    keys = W.surrogate_keys(incoming, existing, "policy_id", "policy_key").collect()
    assert len({r.policy_key for r in keys}) == 100
    assert rows_read.value == 100


def _rows(spark):
    # Made-up fact-ready claims; c4 crosses a year and c5 has an over-long id.
    data = [
        ("c1", "p1", "v1", "Kestrin", dt.date(2025, 12, 30), dt.date(2026, 1, 2), "FIRE", "PAID", 150.0, 0.01),
        ("c2", "p1", "v1", "Kestrin ", dt.date(2026, 1, 10), dt.date(2026, 1, 10), "FIRE", "OPEN", 50.0, 0.0),
        ("c3", "p2", "v2", "Velora", dt.date(2026, 3, 1), dt.date(2026, 3, 2), "GLASS", "OPEN", 0.0, 0.0),
        ("c4", "p3", "v1", "Velora", dt.date(2026, 1, 1), dt.date(2026, 1, 1), "THEFT", "OPEN", 1e15, 0.0),
        ("c5", "p" * 70, "v3", "Velora", dt.date(2026, 1, 1), dt.date(2026, 1, 1), "THEFT", "OPEN", 1.0, 0.0),
    ]
    df = spark.createDataFrame(
        data,
        "claim_id string, policy_id string, vehicle_id string, city string, accident_dt date, event_date date, "
        "claim_type string, status string, claim_amount double, paid_amount double",
    )
    return df.withColumn("event_timestamp", F.to_timestamp(F.col("event_date"))).withColumn(
        "source_system", F.lit("MOBILE")
    )


def test_load_star_schema_then_incremental_rerun(spark):
    root = fresh_dir(spark, "star-test")
    loaded = star.load_star_schema(spark, _rows(spark), root, AS_OF)
    got = {r.claim_id: r for r in loaded.collect()}
    assert set(got) == {"c1", "c2", "c3"}
    assert got["c1"].city == "Kestrin" and got["c2"].city == "Kestrin "
    assert got["c1"].vehicle_key == got["c2"].vehicle_key
    t = star.read_warehouse(spark, root)
    assert t["dim_date"].count() == (dt.date(2026, 3, 2) - dt.date(2025, 12, 30)).days + 1
    assert W.check_foreign_keys(t["fact_claim"], t).count() == 0
    assert W.check_unique_keys(t).count() == 0
    assert spark.read.parquet(f"{root}/rejected").count() == 2

    batch = _rows(spark).filter(F.col("claim_id").isin("c1", "c3")).unionByName(
        _rows(spark).filter(F.col("claim_id") == "c1").withColumn("claim_id", F.lit("c9")).withColumn(
            "event_date", F.lit(dt.date(2026, 4, 5))
        ).withColumn("vehicle_id", F.lit("v9"))
    )
    before = t["fact_claim"].agg(F.max("claim_key")).first()[0]
    first = {r.claim_id: r for r in star.load_incremental(spark, batch, root, AS_OF).collect()}
    assert first["c1"].outcome == "duplicate" and first["c3"].outcome == "duplicate"
    assert first["c9"].outcome == "inserted" and first["c9"].claim_key > before
    assert first["c9"].policy_key == got["c1"].policy_key
    t = star.read_warehouse(spark, root)
    assert W.check_foreign_keys(t["fact_claim"], t).count() == 0
    counts = {n: df.count() for n, df in t.items()}
    again = {r.claim_id: r.outcome for r in star.load_incremental(spark, batch, root, AS_OF).collect()}
    assert set(again.values()) == {"duplicate"}
    assert {n: df.count() for n, df in star.read_warehouse(spark, root).items()} == counts
    assert sorted(r.claim_id for r in spark.read.parquet(f"{root}/quarantine").collect()) == ["c1", "c3"]
    # A fact written anew under the same folder does not keep the claims of the old one.
    star.load_star_schema(spark, _rows(spark).filter("claim_id = 'c2'"), root, AS_OF)
    anew = {r.claim_id: r.outcome for r in star.load_incremental(spark, batch, root, AS_OF).collect()}
    assert set(anew.values()) == {"inserted"}


def test_catalog_tables_show_the_latest_load(spark):
    for claims in (["c1", "c2"], ["c3"]):
        rows = _rows(spark).filter(F.col("claim_id").isin(claims))
        star.load_star_schema(spark, rows, fresh_dir(spark, "star-test"), AS_OF)
        shown = spark.table(f"{WAREHOUSE_NAMESPACE}.fact_claim")
        assert sorted(r.claim_id for r in shown.collect()) == claims


def test_row_constraints_and_report(spark):
    fact = spark.createDataFrame(
        [(1, "c1", 1, 1, 20260101, 20260101, 1, AS_OF, "FIRE", "OPEN", -1.0, 2.0, "M", AS_OF),
         (2, "c1", None, 1, 20260101, 20270101, 9, AS_OF, "FIRE", "X" * 31, 5.0, 6.0, "M", AS_OF)],
        "claim_key long, claim_id string, policy_key long, vehicle_key long, accident_date_key int, event_date_key int, "
        "location_key long, event_timestamp timestamp, claim_type string, claim_status string, claim_amount double, "
        "paid_amount double, source_system string, loaded_at timestamp",
    ).withColumn("claim_amount", F.col("claim_amount").cast("decimal(16,2)")).withColumn(
        "paid_amount", F.col("paid_amount").cast("decimal(16,2)")
    )
    dims = {
        "dim_date": W.calendar_rows(spark.createDataFrame([(dt.date(2026, 1, 1),)], "full_date date")),
        "dim_policy": spark.createDataFrame([(1, "p1", AS_OF)], "policy_key long, policy_id string, effective_from timestamp"),
        "dim_vehicle": spark.createDataFrame([(1, "v1", AS_OF)], "vehicle_key long, vehicle_id string, effective_from timestamp"),
        "dim_location": spark.createDataFrame([(1, "Velora", "TRK")], "location_key long, city string, country_code string"),
    }
    tables = {**dims, "fact_claim": fact}
    cons = {(r.table_name, r.row_key, r.constraint_name) for r in W.check_row_constraints(tables).collect()}
    assert cons == {
        ("fact_claim", 1, "claim_amount_non_negative"),
        ("fact_claim", 1, "paid_amount_range"),
        ("fact_claim", 2, "not_null:policy_key"),
        ("fact_claim", 2, "max_length:claim_status"),
        ("fact_claim", 2, "paid_amount_range"),
        ("dim_location", 1, "length:country_code"),
    }
    orphans = {(r.claim_key, r.column_name, r.key_value) for r in W.check_foreign_keys(fact, tables).collect()}
    assert orphans == {(2, "event_date_key", 20270101), (2, "location_key", 9)}
    report = {(r.table_name, r.check_name): r.violations for r in W.integrity_report(
        W.check_row_constraints(tables), W.check_unique_keys(tables), W.check_foreign_keys(fact, tables)).collect()}
    assert report[("fact_claim", "duplicate:claim_id")] == 1
    assert report[("fact_claim", "paid_amount_range")] == 2
    assert report[("fact_claim", "orphan:location_key")] == 1
