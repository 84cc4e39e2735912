"""Lines that are almost one JSON object; all of them are made up for these tests."""

import datetime as dt
import json

from claimlake.sources.feed import scan_jsonl_tolerant

SCHEMA = "feed_file string, line_number long, received_at timestamp, line string"


def landed(spark, *lines):
    at = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([("landing/a.jsonl", i, at, line) for i, line in enumerate(lines, 1)], SCHEMA)


def test_text_after_the_object_is_corrupt(spark):
    lines = landed(spark, '{"claim_id":"a"}', '{"claim_id":"a"},{}] trailing', '{"claim_id":"a"},{"claim_id":"b"}] x')
    found = scan_jsonl_tolerant(lines).orderBy("line_number").collect()
    assert [r.is_corrupt for r in found] == [False, True, True]


def test_extra_keys_are_sorted_and_keep_repeated_keys_inside(spark):
    row = scan_jsonl_tolerant(landed(spark, '{"z":1,"claim_id":"a","b":{"k":1,"k":2}}')).first()
    assert row.extra_json == '{"b":{"k":2},"z":1}' and json.loads(row.extra_json)


def test_numbers_keep_their_digits(spark):
    tokens = ["12500.40", "1e3", "1E+2", "-0", "0.0", "12345678901234567890.12", "1.10", "NaN", "7"]
    lines = [f'{{"claim_amount" :\t{t} ,"paid_amount":{t}}}' for t in tokens]
    got = scan_jsonl_tolerant(landed(spark, *lines)).orderBy("line_number").collect()
    assert [(r.claim_amount, r.paid_amount) for r in got] == [(t, t) for t in tokens]


def test_only_numbers_of_the_fields_are_read_as_text(spark):
    lines = [
        '{"claim_amount":012}', '{"claim_amount":1_0}', '{"claim_amount":1.}', '{"claim_amount":5',
        r'{"city":"say \"claim_amount\":1.50, {\"paid_amount\":2.50}","claim_amount":1.50,"claim_amount":2.50}',
        '{"city":{"paid_amount":2.5,"at":[1]},"status":[3],"paid_amount":"1.50","x":{"claim_amount":4}}',
    ]
    got = scan_jsonl_tolerant(landed(spark, *lines)).orderBy("line_number").collect()
    assert [r.is_corrupt for r in got] == [True] * 4 + [False] * 2
    assert (got[4].city, got[4].claim_amount) == ('say "claim_amount":1.50, {"paid_amount":2.50}', "2.50")
    assert (json.loads(got[5].city), got[5].status, got[5].paid_amount) == ({"paid_amount": 2.5, "at": [1]}, "[3]", "1.50")
    assert json.loads(got[5].extra_json) == {"x": {"claim_amount": 4}}
