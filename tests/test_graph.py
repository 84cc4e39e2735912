"""Policy clusters against a plain union-find over the same made-up edges."""

import random

from claimlake.operators.graph import linked_claim_clusters


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, v in edges:
        a, b = find(("p", p)), find(("v", v))
        if a != b:
            parent[a] = b
    groups = {}
    for p, v in edges:
        groups.setdefault(find(("p", p)), []).append((p, v))
    out = {}
    for members in groups.values():
        policies = {p for p, _ in members}
        vehicles = {v for _, v in members}
        for p in policies:
            out[p] = (min(policies), len(policies), len(vehicles), len(members))
    return out


def test_long_chain_and_random_graph(spark):
    rng = random.Random(3)
    edges = [(i, i) for i in range(1, 200)] + [(i + 1, i) for i in range(1, 199)]  # one chain of length ~400
    edges += [(1000 + rng.randrange(300), 5000 + rng.randrange(400)) for _ in range(500)]
    edges += [(7, 7)]  # a repeated fact row
    fact = spark.createDataFrame(edges, "policy_key long, vehicle_key long")
    got = {r.policy_key: (r.component_id, r.policies, r.vehicles, r.claims) for r in linked_claim_clusters(fact).collect()}
    assert got == _union_find(edges)
