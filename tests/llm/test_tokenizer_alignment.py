"""Token alignment against one that follows the definition. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimlake.llm.common import join_spread
from claimlake.llm.tokenizer_alignment import align_tokenizers


def byte_level_alphabet():
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def groups_of(text, first, second):
    """Pairs of id lists, one for each group; none if the pieces spell another text."""
    alphabet = byte_level_alphabet()
    a = [(i, len(bytes(alphabet[c] for c in first.id_to_token(i)))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    if b"".join(p for _, p in b) != (" " + text).encode():
        return []
    b = [(i, len(p)) for i, p in b]
    ends = lambda tokens: {sum(n for _, n in tokens[: k + 1]) for k in range(len(tokens))}
    shared = sorted(ends(a) & ends(b))
    out = [([], []) for _ in shared]
    for side, tokens in enumerate((a, b)):
        at = 0
        for i, n in tokens:
            at += n
            out[next(k for k, e in enumerate(shared) if e >= at)][side].append(i)
    return out


def expected(rows, folder):
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    groups = [groups_of(text, first, second) if text else [] for _, text in rows]
    links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
    counts = Counter(pair for found in links for pair in set(found))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    text = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g) for g in groups]
    return [
        (
            doc, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(found),
            sum(counts[p] == most[p[0]] for p in found), sum(counts[p] for p in found),
            hashlib.sha256(t.encode()).hexdigest() if g else "",
        )
        for (doc, _), g, found, t in zip(rows, groups, links, text, strict=True)
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_equals_definition(spark, block_bytes):
    draw = random.Random(3)
    words = ["The", "tokenizer", "überall", "naïve", "12345", "漢字かな", "🙂", "<|endoftext|>", "</s>", "it's", "\n", "  ", "zzzqx"]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 4, 30]))) for _ in range(40)]
    texts += [texts[0]] * 30 + ["", None, " ", "\n\n", "a▁b", "ﬁ ① fullwidth Ａ", "é", "\U00010348" * 40, "漢" * 300, "ab" * 3000]
    rows = [(i % 85 or None, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_a int")
    got = align_tokenizers(docs, os.environ["TOKENIZER_DIR"], block_bytes=block_bytes)
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is not None, r))
    assert order(map(tuple, got.collect())) == order(expected(rows, os.environ["TOKENIZER_DIR"]))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs, os.environ["TOKENIZER_DIR"]).count() == 0


def test_frequent_keys_keep_all_rows(spark):
    rows = spark.range(5000).selectExpr("id", "case when id % 3 = 0 then 1 when id % 7 = 0 then null else id end as k")
    facts = spark.range(0, 5000, 2).selectExpr("id + 1 as k", "id as v")
    want = rows.join(facts, "k", "left").select("id", "v").collect()
    assert sorted(join_spread(rows, facts, "k").select("id", "v").collect(), key=str) == sorted(want, key=str)
