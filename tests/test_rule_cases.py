"""Single-record and small-file cases of the contract and curation rules.

All claim records here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from claimlake.operators import rules
from claimlake.plans import jobs
from claimlake.sources import feed

BASE = {
    "claim_id": "hail-2207",
    "policy_id": "home-and-car-88",
    "vehicle_id": "grey-van-4",
    "event_time": "2026-03-18T21:40:00Z",
    "accident_date": "2026-03-16",
    "claim_type": "FIRE",
    "status": "UNDER_REVIEW",
    "claim_amount": 2750.5,
    "paid_amount": 40,
    "city": "Velora",
    "source_system": "CALL_CENTER",
}


def lines_df(spark, texts, feed_file="landing/t/claims_20260504.jsonl"):
    t0 = dt.datetime(2026, 5, 4, 12, 0, 0)
    rows = [(feed_file, i + 1, t0 + dt.timedelta(seconds=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "feed_file string, line_number long, received_at timestamp, line string")


def reasons_of(spark, record):
    df = rules.validate_claims(feed.raw_records(lines_df(spark, [json.dumps(record)])))
    return list(df.first().reasons)


CASES = [
    ({}, []),
    ({"paid_amount": 2750.51}, ["paid_exceeds_claim"]),
    ({"accident_date": "2026-03-19"}, ["accident_after_event"]),
    ({"policy_id": ""}, ["missing_required:policy_id"]),
    ({"claim_amount": 0, "paid_amount": 0}, []),
    ({"city": " "}, []),
    ({"status": None, "city": None}, ["missing_required:city,status", "invalid_status"]),
    ({"claim_type": "collision"}, ["invalid_claim_type"]),
    ({"claim_amount": "2750.5"}, []),
    ({"claim_amount": None}, ["missing_required:claim_amount", "invalid_amount"]),
    ({"claim_amount": -5, "paid_amount": 0}, ["negative_amount", "paid_exceeds_claim"]),
    ({"claim_amount": -5, "paid_amount": "abc"}, ["invalid_amount"]),
    ({"claim_amount": 10.001, "paid_amount": 10.004}, ["paid_exceeds_claim"]),
    ({"accident_date": "2026-02-30"}, ["invalid_date"]),
    ({"accident_date": "2026-5-3"}, ["invalid_date"]),
    ({"event_time": "2026-05-04"}, []),
    ({"event_time": "2026-05-03T01:00:00+03:00"}, []),
    ({"event_time": "2026-05-04 25:61"}, ["invalid_date"]),
    ({"event_time": "2026-05-04T10:15"}, []),
    ({"event_time": "2026-05-04T10:15:00.123456+03:30"}, []),
    ({"event_time": "2026-05-04T10:15:00.1234567Z"}, ["invalid_date"]),
    ({"event_time": "2026-05-04T10:15:00+24:00"}, ["invalid_date"]),
    ({"event_time": "2026-05-04\n"}, ["invalid_date"]),
    ({"claim_amount": " 1e3 ", "paid_amount": 0}, []),
    ({"claim_amount": "12,500.00"}, ["invalid_amount"]),
    ({"claim_amount": "1_000"}, ["invalid_amount"]),
    ({"claim_amount": "12d"}, ["invalid_amount"]),
    ({"claim_amount": True}, ["invalid_amount"]),
    ({"claim_amount": "NaN"}, ["invalid_amount"]),
    ({"claim_amount": "1e999"}, ["invalid_amount"]),
    ({"claim_type": ["GLASS"]}, ["invalid_claim_type"]),
    ({"claim_id": 0}, []),
]


@pytest.mark.parametrize("change,expected", CASES)
def test_contract_reasons(spark, change, expected):
    assert reasons_of(spark, {**BASE, **change}) == expected


def test_corrupt_and_blank_lines(spark):
    texts = [
        "",
        "   ",
        "\t",
        '{"claim_id": "a"} junk',
        '{"claim_id": "a"}] {"b": 1}',
        "{'claim_id': 'a'}",
        "﻿" + json.dumps(BASE),
        "[" + json.dumps(BASE) + "]",
        "null",
        "42",
        '"claim"',
        "<html>gateway timeout</html>",
        json.dumps(BASE)[:-5],
        "  " + json.dumps(BASE) + "  ",
        '{"claim_id": "x", "claim_id": "y", "note": 1, "note": {"b": 2, "a": [1]}}',
        '{"claim_amount": NaN, "paid_amount": -Infinity}',
    ]
    got = feed.scan_jsonl_tolerant(lines_df(spark, texts)).orderBy("line_number").collect()
    assert [r.line_number for r in got] == list(range(4, 17))
    corrupt = {r.line_number: r.is_corrupt for r in got}
    assert [corrupt[i] for i in range(4, 14)] == [True] * 10
    assert corrupt[14] is False
    dup = got[-2]
    assert dup.claim_id == "y"
    assert json.loads(dup.extra_json) == {"note": {"a": [1], "b": 2}}
    special = got[-1]
    assert (special.claim_amount, special.paid_amount) == ("NaN", "-Infinity")
    assert got[10].claim_amount == "2750.5" and got[10].extra_json is None


def test_rounding_on_binary_value(spark):
    texts = [json.dumps({**BASE, "claim_id": f"c{i}", "claim_amount": v, "paid_amount": 0}) for i, v in
             enumerate([2.675, 0.125, 1.005, "12500.40", 0.375])]
    disp = jobs.contract_dispositions(lines_df(spark, texts))
    got = sorted((r.claim_id, r.claim_amount) for r in jobs.accepted_rounded(disp).collect())
    assert got == [("c0", 2.67), ("c1", 0.12), ("c2", 1.0), ("c3", 12500.4), ("c4", 0.38)]


TRIAGE = [
    ({}, None),
    ({"claim_id": None}, "missing_claim_id"),
    ({"claim_id": ""}, None),
    ({"claim_amount": -1, "paid_amount": -2}, "negative_claim_amount"),
    ({"paid_amount": -2}, "negative_paid_amount"),
    ({"paid_amount": 20000}, "paid_exceeds_claim"),
    ({"accident_date": "2026-05-04", "event_time": "2026-05-04T01:00:00+03:00"}, "accident_after_event"),
    ({"claim_amount": "12500.40"}, None),
    ({"event_time": "not-a-time"}, None),
    ({"status": "FLOOD", "city": ""}, None),
]


@pytest.mark.parametrize("change,expected", TRIAGE)
def test_triage(spark, change, expected):
    typed = feed.scan_json_typed(lines_df(spark, [json.dumps({**BASE, **change})]))
    assert rules.triage_claims(typed).first().quality_reason == expected


def test_triage_nan_paid_counts_as_greater(spark):
    text = json.dumps(BASE).replace('"paid_amount": 40', '"paid_amount": NaN')
    typed = feed.scan_json_typed(lines_df(spark, [text]))
    assert rules.triage_claims(typed).first().quality_reason == "paid_exceeds_claim"


def test_event_times_in_utc(spark):
    typed = feed.scan_json_typed(
        lines_df(spark, [json.dumps({**BASE, "event_time": t}) for t in
                         ["2026-05-31T23:30:00-03:00", "2026-05-04", "2026-02-30T10:00:00Z", "yesterday"]])
    )
    rows = rules.event_year_month(typed).orderBy("line_number").collect()
    assert [(r.event_year, r.event_month) for r in rows] == [(2026, 6), (2026, 5), (None, None), (None, None)]
    times = rules.type_event_times(typed).orderBy("line_number").collect()
    assert times[0].event_date == dt.date(2026, 6, 1)
    assert times[1].event_timestamp == dt.datetime(2026, 5, 4, 0, 0)


def test_survivor_is_repeatable(spark):
    texts = [
        json.dumps({**BASE, "event_time": "2026-05-04T12:00:00Z", "city": "late"}),
        json.dumps({**BASE, "event_time": "2026-05-04T11:00:00Z", "city": "early"}),
        json.dumps({**BASE, "event_time": "bad", "city": "nulltime"}),
    ]
    typed = rules.with_triage(rules.with_event_times(feed.scan_json_typed(lines_df(spark, texts))))
    from claimlake.operators import dedup

    row = dedup.survivor_per_claim(typed.filter(F.col("quality_reason").isNull())).first()
    assert row.city == "early"
