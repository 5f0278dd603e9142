import random

from pyspark.sql import functions as F

from tablewarden.operators.components import connected_components
from tablewarden.plans.contracts import duplicate_clusters
from tablewarden.plans.common import read


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for node, link in pairs:
        find(node)
        if link is None:
            continue
        if link in by_link:
            a, b = find(node), find(by_link[link])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_link[link] = node
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find_on_random_memberships(spark):
    rng = random.Random(7)
    # A long chain (many rounds), a hub shared by many nodes, isolated nodes and NULL links.
    pairs = [(i, f"chain{i // 2 if i % 2 else (i - 1) // 2}") for i in range(1, 40)]
    pairs += [(100 + i, "hub") for i in range(30)] + [(200 + i, None) for i in range(5)]
    pairs += [(rng.randint(300, 360), f"r{rng.randint(0, 25)}") for _ in range(80)]
    df = spark.createDataFrame(pairs, "node bigint, link string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = {n: c for n, c in _union_find(pairs).items() if any(n == p[0] and p[1] is not None for p in pairs)}
    assert got == expected


def test_duplicate_clusters_match_brute_force(spark, odd):
    contracts = read(spark, odd, "manage_contract")
    got = {(r.contract_id, r.cluster_id, r.cluster_size) for r in duplicate_clusters(contracts).collect()}
    rows = contracts.select(
        "contract_id", F.upper(F.trim("contract_no")).alias("n"), F.trim("customer_name").alias("c"),
        "contract_amount", F.to_date("signed_date").alias("d"), "contract_no",
    ).collect()
    pairs = []
    for r in rows:
        pairs.append((r.contract_id, None if r.contract_no is None else "no:" + r.n))
        if r.c is not None and r.contract_amount is not None and r.d is not None:
            pairs.append((r.contract_id, f"deal:{r.c}|{r.contract_amount}|{r.d}"))
    comp = _union_find(pairs)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    expected = {(n, c, sizes[c]) for n, c in comp.items() if sizes[c] >= 2}
    assert got == expected


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(5000).selectExpr("id AS node", "explode(array(id, id + 1)) AS link")
    assert {r.component for r in connected_components(chain).select("component").distinct().collect()} == {0}
