"""Fingerprints against a plain version. All texts are made up for the tests."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from claimlake.llm.syncmers import ENDING, K, likeness, with_fingerprint
from tests.llm.test_corpus_operators import prose

HANZI = "".join(random.Random(4).choices([chr(c) for c in range(0x4E00, 0x5200)], k=1200))


def plain_anchors(text: str | None) -> list:
    """The distinct chosen runs of units in order of appearance. East Asian characters and emoji are units of their own."""
    ends = rf"{ENDING}⺀-\U0010ffff"
    units = re.findall(rf"[^\s{ends}]*[{ends}]|[^\s{ends}]+", text or "")
    hashes = [xxhash.xxh64_intdigest(u.encode(), 42) for u in units]
    hashes = [h - (h >> 63 << 64) for h in hashes]
    found = []
    for i in range(len(units) - K + 1):
        inner = hashes[i : i + K]
        if min(inner) in (inner[0], inner[-1]):
            found.append(tuple(units[i : i + K]))
    return list(dict.fromkeys(found if len(units) >= K else [tuple(units)] if units else []))


def alike(a: str | None, b: str | None) -> float:
    a, b = plain_anchors(a), plain_anchors(b)
    of_a, of_b = [x for x in a if x in set(b)], [x for x in b if x in set(a)]
    same = set(zip([None, *of_a], of_a, strict=False)) & set(zip([None, *of_b], of_b, strict=False))
    return 2 * len(same) / (len(a) + len(b)) if a or b else 1.0


def compared(spark, pairs: list[tuple]) -> list:
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i long, a string, b string")
    rows = with_fingerprint(with_fingerprint(rows, "a", "of_a"), "b", "of_b")
    return rows.withColumn("likeness", likeness(F.col("of_a"), F.col("of_b"))).orderBy("i").collect()


def test_anchors_and_likeness_equal_plain_version(spark):
    long = " ".join(prose(1, 300))
    moved = long[800:] + " " + long[:800]
    repeated = " ".join(prose(2, 12) * 5)
    pairs = [
        (long, long[200:900] + " new end"), (long, moved), (repeated, long + repeated), (HANZI, HANZI[:500] + "x" + HANZI[500:]),
        (None, ""), (" \n", None), ("", "abc"), ("Bo", "Bo"), ("aaaaaaaaaaaaaaaa", "aaaaaaaaa"),
        ("12,5 é😀b " * 9, "é😀b 12,5 " * 8), (" ".join(prose(3, 20_000)), long),
    ]
    for (a, b), got in zip(pairs, compared(spark, pairs), strict=True):
        assert len(got.of_a) == len(plain_anchors(a)) and len(got.of_b) == len(plain_anchors(b))
        assert abs(got.likeness - alike(a, b)) < 1e-12


def test_near_copies_of_every_length_are_alike(spark):
    for text in (" ".join(prose(1, 300)), HANZI):
        sizes = (60, 199, 250, 399, 401, 700, 1190)
        halves = compared(spark, [(text[:n], text[: n - n // 2]) for n in sizes])
        assert all(r.likeness > 0.4 for r in halves)
        copies = compared(spark, [(text[:n], text[: n + 2]) for n in sizes])
        assert all(r.likeness > 0.8 for r in copies)


def test_other_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "one two three", "x")], "`doc.id` long, text string, fingerprint string")
    got = with_fingerprint(rows, "text", "fingerprint")
    assert got.columns == ["doc.id", "text", "fingerprint"]
    assert len(got.first().fingerprint) == len(plain_anchors("one two three"))
    assert with_fingerprint(rows.limit(0), "text", "fingerprint").count() == 0
