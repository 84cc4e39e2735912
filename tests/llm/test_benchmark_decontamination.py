"""Benchmark passages against a word-by-word search. All texts are made up for the tests."""

import random
import re

import pytest

from claimlake.llm.benchmark_decontamination import find_benchmark_passages, remove_benchmark_passages

WORDS = ["ka", "lo", "Mi", "nu", "é", "7", "漢字", "x9"]


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items, size):
    own = words(text)
    hit, found = set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        length = min(size, len(theirs))
        windows = {tuple(theirs[i : i + length]) for i in range(len(theirs) - length + 1)} if length else set()
        for i in range(len(own) - length + 1):
            if tuple(own[i : i + length]) in windows:
                hit |= set(range(i, i + length))
                found.add(item)
    return len(own), len(hit), sorted(found - {None})


def sample():
    draw = random.Random(5)
    text = lambda n: "".join(draw.choice(WORDS) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(draw.choice([2, 3, 8, 30]))) for i in range(30)]
    items += [(3, text(20)), (40, None), (41, ""), (42, "..."), (None, text(12)), (43, items[5][1]), (43, items[5][1])]
    docs = [(i, text(draw.choice([1, 5, 40, 200]))) for i in range(60)]
    docs += [(100 + i, text(4) + (items[i][1] or "") + text(4)) for i in range(30)]
    docs += [(200, None), (201, ""), (202, " - "), (7, items[1][1]), (None, items[2][1]), (300, text(20000) + items[8][1])]
    return docs, items


@pytest.mark.parametrize("index_bytes", [1 << 20, 1500])
def test_equals_word_by_word_search(spark, index_bytes):
    rows, items = sample()
    docs = spark.createDataFrame([(*r, "kept", "other") for r in rows], "doc_id long, text string, items string, lang string")
    found = find_benchmark_passages(
        docs, spark.createDataFrame(items, "item_id long, text string"), window_words=4, index_bytes=index_bytes
    )
    got = sorted((str(r.doc_id), r.text or "", r.n_words, r.n_hit, sorted(r.items)) for r in found.collect())
    assert got == sorted((str(i), t or "", *expected(t, items, 4)) for i, t in rows)
    assert found.columns == ["doc_id", "text", "lang", "n_words", "n_hit", "items", "spans"]


def test_removal_leaves_other_words(spark):
    items = spark.createDataFrame([("a", "One two, three four")], "item_id string, text string")
    rows = [(1, "é zero ONE two-three four. Five"), (2, "one two three"), (3, None), (4, "one two three four")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = remove_benchmark_passages(docs, items, window_words=4)
    assert sorted(map(tuple, cleaned.collect())) == [(1, "é zero . Five"), (2, "one two three"), (3, None), (4, "")]
    left = remove_benchmark_passages(docs, items, whole_documents=True, window_words=4)
    assert sorted(r.doc_id for r in left.collect()) == [2, 3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.items) for r in find_benchmark_passages(docs, none).collect()] == [(2, 0, [])]
    assert find_benchmark_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
