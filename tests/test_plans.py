"""Plan properties: no Python in the data path, pruned scans, partitioned windows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimlake.functions.dates import ISO_DATETIME
from claimlake.functions.json_fields import numbers_as_text
from claimlake.functions.numbers import NUMERIC_TEXT
from claimlake.plans import from_tables as T
from claimlake.plans import jobs, star
from claimlake.streaming.messages import claim_messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["validate_claims", "dedup_first_valid", "triage_claims", "quality_summary", "monthly_loss_ratio", "check_foreign_keys"],
)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(T, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_report_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(T.monthly_loss_ratio(spark, sf001))
    assert "struct<event_date_key:int,claim_amount:decimal(16,2),paid_amount:decimal(16,2)>" in plan
    assert "claim_status" not in plan


def test_deduplication_window_is_partitioned_and_parses_once(spark, sf001):
    df = T.dedup_first_valid(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json") == 1
    plan = _plan(df)
    assert "Window [" in plan and "_group" in plan


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, T.dedup_first_valid(spark, sf0001).collect()))
        b = sorted(map(tuple, T.build_dim_policy(spark, sf0001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert sorted(map(tuple, T.dedup_first_valid(spark, sf0001).collect())) == a
        assert sorted(map(tuple, T.build_dim_policy(spark, sf0001).collect())) == b
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_texts_are_read_once_however_often_filters_use_them(spark):
    """Typing and rounding must not be copied into the filter on the curation reason."""
    schema = "feed_file string, line_number long, received_at timestamp, line string"
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        rows = jobs.backfill_rows(spark.createDataFrame([("claims_20260101.jsonl", 1, None, "{}")], schema))
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    # The rules read the time once (its date) and the curated columns once; there are two amounts.
    assert 1 <= plan.count(ISO_DATETIME) <= 2
    assert 2 <= plan.count(NUMERIC_TEXT) <= 4
    assert plan.count("format_number") == 2


LINES = "feed_file string, line_number long, received_at timestamp, line string"


def test_rules_run_without_lambda_functions(spark):
    """Spark interprets a lambda function together with every rule that it reads."""
    rows = jobs.backfill_rows(spark.createDataFrame([("claims_20260101.jsonl", 1, None, "{}")], LINES))
    loaded = star.with_load_violations(rows, dt.datetime(2026, 1, 1))
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        assert "lambda" not in loaded._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")


def test_messages_read_only_the_claim_id(spark):
    lines = ['{"claim_id": 1.50, "city": {"claim_id": 2}}', '{"claim_id": "a", "claim_id": "b"}', '{"city": "x"}', '{"claim_id": "a"} x']
    messages = claim_messages(spark.createDataFrame([("f", i, None, line) for i, line in enumerate(lines)], LINES))
    assert "policy_id" not in messages._jdf.queryExecution().optimizedPlan().toString()
    assert [r.key for r in messages.orderBy("line_number").collect()] == ["1.50", "b", None, None]


@pytest.mark.parametrize(
    ("line", "read"),
    [
        ('{"paid" : 1,"amount" :\t-2.50e3 }', '{"paid" : 1,"amount":"\\u0001-2.50e3" }'),
        ('{"amount":1,"amount":2}', '{"amount":"\\u00011","amount":"\\u00012"}'),
        (r'{"note":"\"amount\": 1,","x_amount":1,"amount":01}', r'{"note":"\"amount\": 1,","x_amount":1,"amount":01}'),
        ('{"amount":"1","note":": 1,"}', '{"amount":"1","note":": 1,"}'),
    ],
)
def test_only_whole_numbers_of_named_keys_are_marked(spark, line, read):
    assert spark.createDataFrame([(line,)], "line string").select(numbers_as_text(F.col("line"), ["amount"])).first()[0] == read
