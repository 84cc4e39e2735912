"""Reloading of repaired claims against plain Python, and after runs that were broken off."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from claimlake.plans import from_tables as T
from claimlake.plans import jobs, reload
from claimlake.session import fresh_dir
from tests import contract_in_python as R
from tests.test_jobs import BrokenOff
from tests.test_rule_cases import BASE
from tests.test_streaming import _day_lines


def expected(rows, late):
    """Outcome and texts of each invalid record; ``late`` has the keys that triage rejects in UTC."""
    received = {(r["feed_file"], r["line_number"]): r["received_at"] for r in rows}
    results = R.run(rows)
    accepted = {r["claim_id"] for r in results if r["disposition"] == "accepted"}
    out = {}
    for r in sorted(results, key=lambda r: (received[r["key"]], r["key"])):
        if r["disposition"] != "invalid":
            continue
        record = dict(r["record"] or {})
        for name in ("claim_type", "status"):
            if isinstance(record.get(name), str) and not isinstance(record[name], R.Num):
                record[name] = "".join(c.upper() if c.isascii() else c for c in record[name].strip(" \t\r\n"))
        reasons = R.reasons(r["corrupt"], record) or (["accident_after_event"] if r["key"] in late else [])
        outcome = "rejected" if reasons else "duplicate" if r["claim_id"] in accepted else "reloaded"
        if outcome == "reloaded":
            accepted.add(r["claim_id"])
        out[r["key"]] = (r["claim_id"], R.text(record.get("claim_type")), R.text(record.get("status")), outcome, reasons)
    return out


def test_given_feed(spark, sf001):
    rows = pq.read_table(f"{sf001}/claim_feed.parquet").to_pylist()
    late = {(r.feed_file, r.line_number) for r in T.triage_claims(spark, sf001).filter("quality_reason = 'accident_after_event'").collect()}
    got = T.reload_quarantine(spark, sf001).collect()
    want = expected(rows, late)
    assert len(got) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in got} == want
    assert {r.outcome for r in got} >= {"reloaded", "rejected"}


def made_up(spark):
    claim = lambda i, **fields: json.dumps({**BASE, "claim_id": i, **fields})
    local = dict(event_time="2026-05-04T01:00:00+03:00", accident_date="2026-05-04")
    return _day_lines(
        spark,
        dt.date(2026, 5, 4),
        [
            claim("a", status=" paid\n"), claim("a", claim_type="theft"), claim("b", status="open"), claim("b"), claim("b"),
            claim("c", status="paid", **local), claim("d", status="lost"), "no json", claim("e"), claim("f", status=True),
        ],
    )


def test_reload_moves_each_claim_once_wherever_it_breaks_off(spark, monkeypatch):
    root = fresh_dir(spark, "reload-test")
    jobs.backfill_daily_runs(made_up(spark), root)
    before = {r.claim_id for r in jobs.read_backfill(spark, root).collect()}
    assert before == {"b", "e"}
    for last_write in range(4):
        left = [last_write]

        def stopping(write):
            def stop(*args, **kwargs):
                if not left[0]:
                    raise BrokenOff
                left[0] -= 1
                return write(*args, **kwargs)

            return stop

        with monkeypatch.context() as patched:
            for name in ("parquet", "insertInto"):
                patched.setattr(DataFrameWriter, name, stopping(getattr(DataFrameWriter, name)))
            with pytest.raises(BrokenOff):
                reload.reload_quarantine(spark, root)
        assert {r.claim_id for r in jobs.read_backfill(spark, root).collect()} == before
    first = {r.line_number: (r.outcome, r.reasons) for r in reload.reload_quarantine(spark, root).collect()}
    assert first == {
        1: ("reloaded", []), 2: ("duplicate", []), 3: ("duplicate", []), 6: ("rejected", ["accident_after_event"]),
        7: ("rejected", ["invalid_status"]), 8: ("rejected", ["invalid_json"]), 10: ("rejected", ["invalid_status"]),
    }
    again = {r.line_number: (r.outcome, r.reasons) for r in reload.reload_quarantine(spark, root).collect()}
    assert again == {n: v for n, v in first.items() if n != 1}
    assert sorted(r.claim_id for r in jobs.read_backfill(spark, root).collect()) == ["a", "b", "e"]
    current = jobs.finished_batches(spark, root, quarantine=True)
    kept = spark.read.parquet(f"{root}/quarantine").filter(F.col("batch_id").isin(current))
    assert sorted(r.line_number for r in kept.collect()) == [2, 3, 5, 6, 7, 8, 10]
