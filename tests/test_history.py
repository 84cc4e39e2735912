"""Status periods and the loss triangle against plain Python over the same reports."""

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from claimlake.operators import history as H
from claimlake.plans import from_tables as T
from claimlake.sources import feed
from tests import contract_in_python as R


def event_instant(text: str) -> dt.datetime:
    moment = dt.datetime.fromisoformat(text)
    return moment.astimezone(dt.timezone.utc).replace(tzinfo=None) if moment.tzinfo else moment


def valid_reports(rows):
    """(claim_id, event time, arrival, status, accident date, claimed, paid, line) of each valid line."""
    received = {(r["feed_file"], r["line_number"]): r for r in rows}
    found = []
    for result in R.run(rows):
        if result["valid"]:
            v, row = result["values"], received[result["key"]]
            arrival = (row["received_at"].replace(tzinfo=None), *result["key"])
            money = [round(R.numeric(v[f]), 2) for f in ("claim_amount", "paid_amount")]
            found.append(
                (v["claim_id"], event_instant(v["event_time"]), arrival, v["status"], R.strict_date(v["accident_date"]), *money, row["line"])
            )
    return found


def expected_history(rows):
    claims, seen = defaultdict(list), set()
    for report in sorted(valid_reports(rows), key=lambda r: r[2]):
        if (report[0], report[-1]) not in seen:
            seen.add((report[0], report[-1]))
            claims[report[0]].append(report)
    out = set()
    for claim, reports in claims.items():
        periods = []
        for _, moment, _, status, _, _, paid, _ in sorted(reports, key=lambda r: r[1:3]):
            if periods and periods[-1][0] == status:
                periods[-1][2] = paid
            else:
                periods.append([status, moment, paid])
        ends = [p[1] for p in periods[1:]] + [None]
        out |= {(claim, i + 1, s, start, end, paid) for i, ((s, start, paid), end) in enumerate(zip(periods, ends, strict=True))}
    return out


def expected_triangle(rows):
    month = lambda d: d.year * 12 + d.month - 1
    reports = valid_reports(rows)
    last = max(month(r["received_at"]) for r in rows)
    out = {}
    for known in range(min(month(r[4]) for r in reports), last + 1):
        latest = {}
        for r in reports:
            if month(r[2][0]) <= known and (r[0] not in latest or r[1:3] > latest[r[0]][1:3]):
                latest[r[0]] = r
        for accident in {month(r[4]) for r in reports}:
            if accident <= known:
                own = [r for r in latest.values() if month(r[4]) == accident]
                sums = [round(sum(r[i] for r in own), 2) for i in (5, 6)]
                out[accident // 12, accident % 12 + 1, known - accident] = (len(own), *sums)
    return out


def line(claim="c1", event="2026-03-01T10:00:00Z", accident="2026-02-20", status="OPEN", paid=0.0):
    """A claim line made up for the test."""
    fields = dict(
        claim_id=claim, policy_id="p", vehicle_id="v", event_time=event, accident_date=accident, claim_type="GLASS",
        status=status, claim_amount=500.1, paid_amount=paid, city="Velora", source_system="MOBILE",
    )
    return json.dumps(fields)


@pytest.fixture(scope="module")
def made_up():
    lines = [
        ("2026-03-01", line()),
        ("2026-03-02", line(event="2026-03-05T00:00:00Z", status="PAID", paid=10.25)),
        ("2026-03-03", line()),  # sent again: counts once
        ("2026-04-02", line(event="2026-03-04T00:00:00+03:00", status="REJECTED", paid=1.5)),  # late: splits in between
        ("2026-05-02", line(event="2026-03-09", status="OPEN", accident="2026-01-31", paid=3)),  # returns, and moves month
        ("2026-05-03", line(event="2026-03-10", status="OPEN", accident="2026-01-31", paid=4.005)),
        ("2026-05-03", line(claim="c2", event="2026-06-10", accident="2026-06-01")),  # known before it happened
        ("2026-05-04", line(claim="c3", event="2026-03-10", accident="2025-11-01", status="open")),  # invalid
        ("2026-05-04", line(claim="c4", event="2026-03-10", accident="2026-03-01")),
        ("2026-05-05", line(claim="c4", event="2026-03-11", accident="2026-02-28")),  # March is named but never stands
        ("2026-07-15", ""),
    ]
    return [
        dict(feed_file="landing/a/claims_20260301.jsonl", line_number=i + 1, received_at=dt.datetime.fromisoformat(d), line=text)
        for i, (d, text) in enumerate(lines)
    ]


def frame(spark, rows):
    return spark.createDataFrame(rows, "feed_file string, line_number long, received_at timestamp, line string")


def triangle(rows):
    return {tuple(r)[:3]: (r.claims, round(r.claimed_amount, 2), round(r.paid_amount, 2)) for r in rows}


def test_made_up_history(spark, made_up):
    reports = H.claim_reports(feed.raw_records(frame(spark, made_up)))
    got = H.claim_status_history(reports).collect()
    assert len(got) == 6 and {tuple(r) for r in got} == expected_history(made_up)
    assert [r.status for r in sorted(got) if r.claim_id == "c1"] == ["OPEN", "REJECTED", "PAID", "OPEN"]


def test_made_up_triangle(spark, made_up):
    lines = frame(spark, made_up)
    got = H.claim_development(H.claim_reports(feed.raw_records(lines)), lines.selectExpr("max(received_at) received_at"))
    assert triangle(got.collect()) == expected_triangle(made_up)


def test_given_feed(spark, sf001):
    rows = pq.read_table(f"{sf001}/claim_feed.parquet").to_pylist()
    history = T.claim_status_history(spark, sf001).collect()
    want = expected_history(rows)
    assert len(history) == len(want) and {tuple(r) for r in history} == want
    development = T.claim_development(spark, sf001).collect()
    want = expected_triangle(rows)
    assert len(development) == len(want) and triangle(development) == want


def test_no_row_per_claim_and_month(spark, made_up):
    reports = H.claim_reports(feed.raw_records(frame(spark, made_up)))
    # A report takes back one standing and adds another at most; the accident months it names add a row each.
    assert H._standing_changes(reports).count() <= 2 * reports.count() + reports.select("claim_id", "accident_dt").distinct().count()


def test_no_reports(spark):
    lines = frame(spark, [])
    reports = H.claim_reports(feed.raw_records(lines))
    assert H.claim_status_history(reports).count() == 0
    assert H.claim_development(reports, lines.selectExpr("max(received_at) received_at")).count() == 0
