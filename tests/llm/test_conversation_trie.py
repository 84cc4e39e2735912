"""The conversation trie against one built from all prefixes. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from claimlake.llm.conversation_trie import DIGEST, Peeler, describe_trie


def expected(conversations):
    """Rows per node from ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return sorted(
        (
            min(members[node]), len(node), min(members[node[:-1]]) if node else -1, len(members[node]),
            len(children[node]), leaves[node], saved[node], hashlib.sha256(ends(node).encode()).hexdigest(),
        )
        for node in members
    )


def conversations():
    draw = random.Random(2)
    found = {}
    for conv in range(300):
        turns = [(draw.choice(["user", "assistant", ""]), draw.choice(["hi", "é🙂", "", "ok"])) for _ in range(draw.randint(0, 6))]
        found[conv] = turns
    found |= {1000 + i: [("user", "same"), ("assistant", "answer")] for i in range(2500)}
    found |= {5000 + i: [("user", "same")] * (300 + i % 2) for i in range(5)}
    found[6000] = [("user", str(i)) for i in range(400)]
    return found


def test_equals_trie_of_all_prefixes(spark):
    found = conversations()
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, turns in found.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(7)
    ids = spark.createDataFrame([(c,) for c in [*found, None, 0]], "conv_id long")
    got = sorted(tuple(-1 if v is None else v for v in r) for r in describe_trie(turns, ids).collect())
    assert got == expected(found)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert describe_trie(turns).count() == 0


@pytest.mark.parametrize("run", [1, 2, 5, 17])
def test_runs_of_any_length_give_the_same_nodes(run):
    draw = random.Random(run)
    paths = sorted({b"".join(draw.choice([b"a", b"b"]) * DIGEST for _ in range(draw.randint(0, 9))) for _ in range(200)})

    def peel(rows, size):
        done, left = [], []
        for i in range(0, len(rows), size):
            peeler = Peeler(whole=size >= len(rows))
            for row in rows[i : i + size]:
                peeler.add(*row)
            peeler.end()
            done += peeler.finished
            left += peeler.open
        return done, sorted(left, key=lambda row: row[0])

    rows = [(p, [3] * (len(p) // DIGEST), len(p) // DIGEST, [(2, i, 0, 0, 0)]) for i, p in enumerate(paths)]
    want, _ = peel(rows, len(rows))
    first, left = peel(rows, run)
    second, left = peel(left, run + 1)
    third, left = peel(left, len(left) + 1)
    assert sorted(first + second + third, key=str) == sorted(want, key=str)
    assert left == []
