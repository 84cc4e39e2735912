"""Corpus operators against brute-force versions and round trips. All texts and vectors are made up for the tests."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlake.llm import nn_descent
from claimlake.llm.components import connected_components
from claimlake.llm.curve_packing import pack_along_curve
from claimlake.llm.language_id import identify_languages, learn_languages
from claimlake.llm.line_dedup import remove_similar_lines
from claimlake.llm.ngram_jaccard_join import ngram_jaccard_join
from claimlake.llm.nn_descent import found_share, near_duplicate_vectors
from claimlake.llm.pii_surrogates import replace_entities
from claimlake.llm.shingles import RARITY_SLOTS, rarity_order, rarity_ranks, rarity_slots
from claimlake.llm.toxicity import learn_toxicity, score_toxicity
from claimlake.llm.warc import archived_pages
from claimlake.llm.word_table_bpe import TOKENIZER_FILE, encode_and_decode

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ro") for b in ("st", "nd", "rg", "lm", "x", "ff", "t", "")]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def near_copies() -> list[tuple]:
    """Groups of texts with a few changed words, and odd rows."""
    rows = []
    for group in range(8):
        base = prose(group, 60 + 10 * group)
        for copy in range(6):
            changed = list(base)
            for k in range(copy % 4):
                changed[(7 * copy + 13 * k) % len(base)] = f"new{copy}{k}"
            rows.append((10 * group + copy, " ".join(changed)))
    return [*rows, (900, None), (901, ""), (902, " \n"), (903, "Two words"), (904, "two WORDS"), (905, "words two")]


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def similar(a: set, b: set) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def smallest_reachable(nodes, links) -> dict:
    root = {n: n for n in nodes}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("tile_bytes", [1 << 20, 4000])
def test_ngram_join_equals_all_pairs(spark, tile_bytes):
    rows = near_copies()
    sets = {i: shingles(t) for i, t in rows}
    want = smallest_reachable(sets, [(a, b) for a, b in combinations(sets, 2) if similar(sets[a], sets[b])])
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("other column"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_jaccard_join(docs, tile_bytes=tile_bytes).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_components_of_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long").repartition(5)).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("block_lines", [1000, 3])
def test_line_dedup_equals_all_pairs(spark, block_lines):
    rows = [(i, None if t is None else f"{t}\nshort line\n{' '.join(prose(i % 3, 30))}") for i, t in near_copies()]
    seen, want = [], {}
    for i, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            found = shingles(line)
            if not any(similar(found, s) for s in seen):
                kept.append(line)
            seen.append(found)
        want[i] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_similar_lines(docs, block_lines=block_lines).collect()} == want


@pytest.mark.parametrize("close", [False, True])
def test_tokens_of_each_set_are_ordered_by_rarity(close):
    draw = np.random.default_rng(5)
    hashes = draw.integers(0, 2**64, 3000, np.uint64)
    if close:  # hashes that only their last bits tell apart
        hashes = (hashes & ~np.uint64(2**40 - 1)) + np.arange(3000, dtype=np.uint64)[::-1]
        hashes[1::2] = hashes[::2] ^ np.uint64(1)
    of = np.arange(3000) // 10
    counts = draw.integers(0, 9, RARITY_SLOTS)
    ranks = rarity_ranks(counts)
    slots = rarity_slots(hashes)
    want = sorted(range(3000), key=lambda i: (of[i], counts[slots[i]], slots[i], hashes[i]))
    assert rarity_order(hashes, of, ranks).tolist() == want


def test_short_lines_go_with_exact_repeats_only(spark):
    rows = [(1, "All rights reserved.\n\nOne"), (2, "all rights  reserved.\n\nreserved. rights All\nOne two"), (3, "一行没有空格的文字\nOne"), (4, "一行没有空格的文字\n \nnew")]
    got = {r.doc_id: r.text for r in remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "\nreserved. rights All\nOne two", 3: "一行没有空格的文字", 4: " \nnew"}


TRICKY = [
    (1, "It's  we'LL 'tis\n\n x　y \t<|endoftext|> z "), (2, None), (3, ""), (4, "é😀½² 12,5"), (None, "word"), (4, "  "),
]


def test_tokens_and_packing(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, TOKENIZER_FILE)
    rows = TRICKY + [(100 + i, " ".join(prose(i, 900))) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    own = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(path).encode_batch([t or "" for _, t in rows], add_special_tokens=False)]
    coded = encode_and_decode(docs, path, block_bytes=5000).collect()
    key = lambda x: (str(x[0]), bytes(x[1]), x[2])
    assert sorted(map(key, coded)) == sorted(map(key, [(i, b, t or "") for (i, t), b in zip(rows, own, strict=True)]))

    pieces = sorted(pack_along_curve(docs, folder).collect(), key=lambda r: (r.sequence_id, r.offset))
    ends = {}
    for r in pieces:
        assert r.offset == ends.get(r.sequence_id, 0) and r.length * 4 == len(r.tokens)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert sum(r.length for r in pieces) == sum(len(b) // 4 + 1 for b in own)


def test_web_archive_round_trip(spark):
    long = "é" * 5000 + "WARC/1.1\r\n\r\n" * 50
    rows = [(3, "u v", long), (1, None, long), (2, "u", "tiny"), (5, "u", "tiny"), (4, "u", None), (None, "u", "x" * 150)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in archived_pages(pages, segment_bytes=700).collect()}
    assert bytes(got[1].payload).decode() == long and got[1].record_type == "response"
    assert (got[3].record_type, got[3].refers_to, got[3].payload_bytes) == ("revisit", 1, len(long.encode()))
    assert got[3].payload_digest == got[1].payload_digest
    assert [got[i].record_type for i in (2, 5, 4, None)] == ["response"] * 4


def test_languages_on_unseen_texts(spark):
    make = lambda letters, i: " ".join("".join(random.Random(f"{letters}{i}{k}").choices(letters, k=5)) for k in range(40))
    rows = [(i, make(s, i), lang) for i in range(60) for s, lang in (("aeioulmn", "xa"), ("àéîôurst", "xb"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(99, None, "xa"), (99, "12 !", None)], docs.schema)
    found = identify_languages(docs.filter("doc_id >= 40").unionByName(odd), learn_languages(docs.filter("doc_id < 40")))
    for r in found.collect():
        assert r.lang_pred == ("und" if r.doc_id == 99 else r.lang) and 0 <= r.score <= 1


def test_toxicity_on_unseen_texts(spark):
    # "zorkface" stands in for an insult.
    rows = [(i, " ".join([*prose(i, 50), *["zorkface"] * (i % 4 == 0)])) for i in range(200)]
    docs = spark.createDataFrame([*rows, (1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(5000, None)], "doc_id long, toxic int")
    for r in score_toxicity(docs, learn_toxicity(docs, labels)).filter("doc_id >= 120").collect():
        assert r.predicted == int(r.doc_id % 4 == 0 and r.doc_id != 1000) and 0 <= r.score <= 1


def test_copy_of_a_toxic_example_with_rare_words(spark):
    # "florbish" and "grimwort" stand in for insults that no other text has.
    rows = [(i, " ".join(prose(i, 50))) for i in range(200)] + [(i, "you florbish grimwort " + " ".join(prose(7, 9))) for i in (300, 301)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(120)] + [(300, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    assert got[301].predicted == 1 and got[301].evidence[0].example == 300
    assert not any(got[i].predicted for i in range(200))


def test_vector_links_equal_all_pairs(spark):
    random_ = np.random.default_rng(3)
    base = random_.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:10] + 0.05 * random_.standard_normal((10, 16)), base[:3], 2 * base[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(90, None), (91, [0.0] * 16), (92, [float("nan")] * 16), (93, [])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    want = smallest_reachable(range(len(unit)), np.argwhere(linked).tolist())
    for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect():
        alone = r.vec_id >= 90
        assert (r.n_links, r.component_id) == ((0, r.vec_id) if alone else (linked[r.vec_id].sum(), want[r.vec_id]))


def test_isolated_vector_pairs_are_found(spark):
    random_ = np.random.default_rng(5)
    base = random_.standard_normal((3000, 64))
    pairs = base[:600] + 0.3 * random_.standard_normal((600, 64))
    group = base[-1] + 0.1 * random_.standard_normal((300, 64))
    vectors = np.concatenate([base, pairs, group])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(rows).collect()}
    assert got == dict(enumerate(linked.sum(1).tolist()))


def test_links_too_rare_for_a_sample_are_found(spark, monkeypatch):
    # Few tables miss many pairs at first, and the sample of vectors holds hardly any.
    for name, value in (("TABLES", 2), ("AUDITED", 20), ("MOST_AUDITED", 40)):
        monkeypatch.setattr(nn_descent, name, value)
    random_ = np.random.default_rng(8)
    base = random_.standard_normal((3000, 64))
    vectors = np.concatenate([base, base[:40] + 0.3 * random_.standard_normal((40, 64))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = ((unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)).sum()
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(rows).agg(F.sum("n_links")).first()[0]
    assert linked >= 40 and found >= 0.95 * linked


def test_audit_sees_lost_pairs_beside_a_large_group(spark):
    random_ = np.random.default_rng(6)
    base = random_.standard_normal((20, 64))
    vectors = np.concatenate([base, base + 0.01, base[0] + 0.01 * random_.standard_normal((400, 64))])
    nodes = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(vectors)], "node long, vector binary")
    group = [(i, 0) for i in (0, 20, *range(40, 440))]
    share = lambda found: found_share(nodes, spark.createDataFrame(found, "node long, component long"), 440, 0.95, "<f8")
    assert share(group) < 0.1 and share([]) == 0
    assert share(group + [(i, i % 20) for i in range(1, 40) if i != 20]) == 1


def test_surrogates(spark):
    # Made-up personal data.
    rows = [
        (1, "Mail Ann.7@post.example.com or ANN.7@POST.EXAMPLE.COM, call +1 (212) 555-0147."),
        (2, "ann.7@post.example.com at 10.20.30.40"), (3, "Clean text of 2024, 12,000 rows."), (4, None), (5, ""),
    ]
    got = {r.doc_id: r for r in replace_entities(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].n_entities for i in range(1, 6)] == [3, 2, 0, 0, 0]
    assert [got[i].text for i in (3, 4, 5)] == [rows[2][1], None, ""]
    one, two = got[1].text.split()[1], got[2].text.split()[0]
    assert one.lower() == two and two != "ann.7@post.example.com"
    assert all(0 <= int(o) <= 255 for o in got[2].text.split()[-1].split("."))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert ngram_jaccard_join(docs).count() == remove_similar_lines(docs).count() == 0
    assert identify_languages(docs, learn_languages(docs)).count() == replace_entities(docs).count() == 0
    assert pack_along_curve(docs, os.environ["TOKENIZER_DIR"]).count() == 0
    assert encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
