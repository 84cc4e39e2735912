"""The distributed contract jobs against a row-by-row Python statement of the contract."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from claimlake.plans import from_tables as T
from tests import contract_in_python as R


@pytest.fixture(scope="module")
def expected(sf001):
    rows = pq.read_table(f"{sf001}/claim_feed.parquet").to_pylist()
    return {r["key"]: r for r in R.run(rows)}


def test_tolerant_scan_fields(spark, sf001, expected):
    got = {(r.feed_file, r.line_number): r for r in T.scan_jsonl_tolerant(spark, sf001).collect()}
    assert set(got) == set(expected)
    for key, want in expected.items():
        row = got[key]
        assert row.is_corrupt == want["corrupt"], key
        for f in R.FIELDS:
            if not want["corrupt"] and not isinstance(want["record"].get(f), (dict, list)):
                assert row[f] == want["values"].get(f), (key, f)


def test_validate_claims(spark, sf001, expected):
    got = {(r.feed_file, r.line_number): (r.claim_id, r.valid, list(r.reasons)) for r in T.validate_claims(spark, sf001).collect()}
    want = {k: (v["claim_id"], v["valid"], v["reasons"]) for k, v in expected.items()}
    bad = [(k, got.get(k), want[k]) for k in want if got.get(k) != want[k]]
    assert not bad, bad[:5]
    assert len(got) == len(want)


def test_dedup_first_valid(spark, sf001, expected):
    got = {(r.feed_file, r.line_number): (r.disposition, list(r.reasons)) for r in T.dedup_first_valid(spark, sf001).collect()}
    want = {k: (v["disposition"], v["final_reasons"]) for k, v in expected.items()}
    bad = [(k, got.get(k), want[k]) for k in want if got.get(k) != want[k]]
    assert not bad, bad[:5]


def test_quality_summary_and_errors(spark, sf001, expected):
    total = len(expected)
    valid = sum(1 for v in expected.values() if v["disposition"] == "accepted")
    row = T.quality_summary(spark, sf001).first()
    assert (row.total_records, row.valid_records, row.invalid_records) == (total, valid, total - valid)
    assert row.validity_rate == round(valid / total, 4)
    errors = Counter(r for v in expected.values() if v["disposition"] != "accepted" for r in v["final_reasons"])
    got = {r.reason: r.error_count for r in T.quality_error_counts(spark, sf001).collect()}
    assert got == dict(errors)


def test_normalize_amounts(spark, sf001, expected):
    got = {(r.feed_file, r.line_number): (r.claim_amount, r.paid_amount) for r in T.normalize_amounts(spark, sf001).collect()}
    want = {
        k: (round(R.numeric(v["values"]["claim_amount"]), 2), round(R.numeric(v["values"]["paid_amount"]), 2))
        for k, v in expected.items()
        if v["valid"]
    }
    assert got == want


def test_check_dates_parse(spark, sf001, expected):
    rows = T.check_dates_parse(spark, sf001).collect()
    for r in rows:
        want = expected[(r.feed_file, r.line_number)]
        rec = want["record"]
        assert r.accident_dt == R.strict_date(rec.get("accident_date"))
        assert r.event_local_date == R.event_local_date(rec.get("event_time"))
        assert (r.reason == "invalid_date") == ("invalid_date" in want["reasons"])


def test_quality_by_source_system(spark, sf001, expected):
    want = {}
    for v in expected.values():
        src = None if v["corrupt"] else v["values"].get("source_system")
        t, ok, dup = want.get(src, (0, 0, 0))
        want[src] = (t + 1, ok + (v["disposition"] == "accepted"), dup + (v["disposition"] == "duplicate"))
    got = {r.source_system: (r.total_records, r.valid_records, r.duplicate_records) for r in T.quality_by_source_system(spark, sf001).collect()}
    assert got == want


def test_daily_feed_quality_deduplicates_per_day(spark, sf001):
    rows = pq.read_table(f"{sf001}/claim_feed.parquet").to_pylist()
    by_day = {}
    for r in rows:
        by_day.setdefault(r["feed_file"][-14:-6], []).append(r)
    want = {}
    for day, day_rows in by_day.items():
        res = R.run(day_rows)
        if res:
            want[day] = (len(res), sum(1 for x in res if x["disposition"] == "accepted"))
    got = {r.feed_date.strftime("%Y%m%d"): (r.total_records, r.valid_records) for r in T.daily_feed_quality(spark, sf001).collect()}
    assert got == want


def test_duplicate_claim_activity(spark, sf001, expected):
    groups = {}
    rows = {(r["feed_file"], r["line_number"]): r for r in pq.read_table(f"{sf001}/claim_feed.parquet").to_pylist()}
    for key, v in expected.items():
        cid = v["claim_id"]
        if v["corrupt"] or cid in (None, ""):
            continue
        groups.setdefault(cid, []).append((rows[key], v["values"].get("status")))
    want = {
        cid: (len(g), len({r["line"] for r, _ in g}), len({s for _, s in g if s is not None}))
        for cid, g in groups.items()
        if len(g) >= 2
    }
    got = {r.claim_id: (r.line_count, r.distinct_texts, r.distinct_statuses) for r in T.duplicate_claim_activity(spark, sf001).collect()}
    assert got == want


def test_late_arrival_report(spark, sf001, expected):
    import datetime as dt

    rows = {(r["feed_file"], r["line_number"]): r for r in pq.read_table(f"{sf001}/claim_feed.parquet").to_pylist()}
    want = {}
    for key, v in expected.items():
        if v["disposition"] != "accepted":
            continue
        ts = dt.datetime.fromisoformat(v["record"]["event_time"])
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=dt.timezone.utc)
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        received = rows[key]["received_at"].replace(tzinfo=None)
        nxt = dt.datetime(ts.year + (ts.month == 12), ts.month % 12 + 1, 1)
        delay = max(0, (received - ts) // dt.timedelta(days=1))
        n, late, worst = want.get((ts.year, ts.month), (0, 0, 0))
        want[(ts.year, ts.month)] = (n + 1, late + (received >= nxt), max(worst, delay))
    got = {(r.event_year, r.event_month): (r.records, r.late_records, r.max_delay_days) for r in T.late_arrival_report(spark, sf001).collect()}
    assert got == want


def test_skew_safe_deduplication_agrees(spark, sf001, expected):
    from claimlake.operators import dedup, rules
    from claimlake.sources import feed

    lines = T._feed(spark, sf001)
    validated = rules.with_validation(feed.raw_records(lines))
    got = {
        (r.feed_file, r.line_number): (r.disposition, list(r.reasons))
        for r in dedup.with_disposition(validated, skew_safe=True).select("feed_file", "line_number", "disposition", "reasons").collect()
    }
    want = {k: (v["disposition"], v["final_reasons"]) for k, v in expected.items()}
    assert got == want
