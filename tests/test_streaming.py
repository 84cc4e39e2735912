"""Streamed curation and messages equal the batch results, across restarts and replays.

All claim lines here are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F
from claimlake.plans import jobs
from claimlake.session import checkpoint, fresh_dir
from claimlake.streaming import curate, messages
from tests.test_rule_cases import BASE


def _day_lines(spark, day, texts):
    t0 = dt.datetime.combine(day, dt.time(8))
    name = f"landing/t/claims_{day:%Y%m%d}.jsonl"
    rows = [(name, i + 1, t0 + dt.timedelta(minutes=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "feed_file string, line_number long, received_at timestamp, line string")


def _days(spark):
    d1, d2, d3 = dt.date(2026, 5, 4), dt.date(2026, 5, 5), dt.date(2026, 5, 6)
    a = {**BASE, "claim_id": "a"}
    b = {**BASE, "claim_id": "b"}
    c = {**BASE, "claim_id": "c", "event_time": "2026-05-04T01:00:00+03:00", "accident_date": "2026-05-04"}
    return [
        _day_lines(spark, d1, [json.dumps({**a, "status": "bad"}), json.dumps(a), "", json.dumps(c)]),
        _day_lines(spark, d2, [json.dumps({**a, "status": "APPROVED"}), json.dumps(b), "not json"]),
        _day_lines(spark, d3, [json.dumps(b), json.dumps({**BASE, "claim_id": "d"})]),
    ]


def test_a_batch_is_triaged_before_it_is_stored(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(jobs, "checkpoint", lambda df: stored.append(checkpoint(df)) or stored[-1])
    late = {"event_time": "2026-05-04T01:00:00+03:00", "accident_date": "2026-05-04"}
    texts = [
        json.dumps({**BASE, "claim_id": "a"}),
        json.dumps({**BASE, **late, "claim_id": "a", "claim_amount": -5}),
        json.dumps({**BASE, **late, "claim_id": "b", "status": "bad"}),
        json.dumps({**BASE, **late, "claim_id": "c"}),
        json.dumps({**BASE, **late, "claim_id": None}),
        "not json",
    ]
    root = fresh_dir(spark, "batch-test")
    jobs.process_batch(_day_lines(spark, dt.date(2026, 5, 4), texts), root, 0)
    rows = spark.read.parquet(f"{root}/quarantine").collect()
    # Only records that the contract accepts have a reason of the triage; each keeps its whole line.
    assert {r.line_number: (r.line, r.reasons, r.quality_reason) for r in rows} == {
        2: (texts[1], ["duplicate_claim_id"], None),
        3: (texts[2], ["invalid_status"], None),
        4: (texts[3], [], "accident_after_event"),
        5: (texts[4], ["missing_required:claim_id"], None),
        6: (texts[5], ["invalid_json"], None),
    }
    assert [r.claim_id for r in curate.curated_rows(spark, root).collect()] == ["a"]
    assert len(stored) == 1 and "quality_reason" in stored[0].columns
    assert {r.line_number for r in stored[0].filter("line is null").collect()} == {1}


def test_messages_round_trip_without_loss_or_repeats(spark):
    days = _days(spark)
    root = fresh_dir(spark, "messages-test")
    topic, sink, chk = f"{root}/topic", f"{root}/sink", f"{root}/chk"
    messages.publish_messages(messages.claim_messages(days[0]), topic)
    messages.run_ingest(spark, topic, sink, chk)
    messages.publish_messages(messages.claim_messages(days[1].unionByName(days[2])), topic)
    messages.run_ingest(spark, topic, sink, chk)
    messages.run_ingest(spark, topic, sink, chk)
    got = spark.read.parquet(sink)
    assert got.count() == 8
    assert got.select("feed_file", "line_number").distinct().count() == 8
    keys = {(r.line_number, r.key, r.is_corrupt) for r in got.filter(F.col("feed_file").endswith("0505.jsonl")).collect()}
    assert keys == {(1, "a", False), (2, "b", False), (3, None, True)}
