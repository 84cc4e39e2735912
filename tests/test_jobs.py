"""Batch jobs: outputs, replacement, backfill order and restart.

All claim lines here are made up for the tests.
"""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F
from claimlake.plans import jobs
from claimlake.session import fresh_dir
from claimlake.sources.id_table import IdTable
from tests.test_rule_cases import BASE, lines_df
from tests.test_streaming import _days


def _all(spark):
    days = _days(spark)
    return days[0].unionByName(days[1]).unionByName(days[2])


def test_curate_job_replaces_and_splits(spark):
    lines = _all(spark)
    root = fresh_dir(spark, "curate-test")
    for _ in range(2):
        curated = jobs.curate_job(lines, f"{root}/curated", f"{root}/quarantine")
        got = curated.collect()
    ids = [r.claim_id for r in got]
    assert len(ids) == len(set(ids))
    quarantine = spark.read.json(f"{root}/quarantine")
    assert quarantine.filter(F.col("quality_reason").isNull()).count() == 0
    reasons = {r.quality_reason for r in quarantine.collect()}
    assert reasons == {"missing_claim_id", "accident_after_event"}
    assert "c" not in ids


def test_backfill_equals_one_pass_and_resumes(spark):
    lines = _all(spark)
    root = fresh_dir(spark, "backfill-test")
    first_two = lines.filter(~F.col("feed_file").endswith("0506.jsonl"))
    jobs.backfill_daily_runs(first_two, root, days_per_batch=1)
    resumed = jobs.backfill_daily_runs(lines, root, days_per_batch=1)
    again = jobs.backfill_daily_runs(lines, root, days_per_batch=1)
    want = sorted((r.claim_id, r.status, r.event_month) for r in jobs.backfill_rows(lines).collect())
    assert sorted((r.claim_id, r.status, r.event_month) for r in resumed.collect()) == want
    assert sorted((r.claim_id, r.status, r.event_month) for r in again.collect()) == want
    quarantine = spark.read.parquet(f"{root}/quarantine")
    dup = quarantine.filter(F.array_contains("reasons", "duplicate_claim_id")).select("feed_file", "line_number")
    assert dup.count() == dup.distinct().count() == 2
    landed = lines.select("feed_file", "line_number", "line")
    assert quarantine.join(landed, ["feed_file", "line_number", "line"]).count() == quarantine.count() > 0


class BrokenOff(Exception):
    """Stands for a lost driver."""


def test_known_ids_are_joined_without_a_shuffle(spark):
    table = IdTable(spark, f"{fresh_dir(spark, 'ids')}/it's", buckets=4)
    table.add(spark.range(100).selectExpr("cast(id as string) claim_id"), "a")
    table.add(spark.range(50, 60).selectExpr("cast(id as string) claim_id"), "b")
    assert (table.count(), table.ids(F.col("batch_id") == "b").count()) == (110, 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        decided = jobs.contract_dispositions(_all(spark), accepted_before=table.ids(F.col("batch_id") != "c"))
        plan = decided._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in plan and "SortMergeJoin" in plan
    assert plan.count("Exchange") == 1  # the batch's own, by claim


def test_older_day_landing_late_adds_no_second_row(spark, tmp_path):
    lines = lines_df(spark, [json.dumps({**BASE, "claim_id": "late-1"})])
    for batch in (20260502, 20260501):
        jobs.process_batch(lines, str(tmp_path), batch)
    assert jobs.read_backfill(spark, str(tmp_path)).count() == 1


def test_only_a_missing_table_counts_as_not_written(spark, tmp_path):
    assert jobs.read_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "ids").mkdir()
    (tmp_path / "ids" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="."):
        jobs.read_written(spark, str(tmp_path / "ids"))
