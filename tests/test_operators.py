"""Operators against brute-force versions on generated rows."""

from __future__ import annotations

import random


from verba.operators import connected_components, dense_key, first_by


def test_dense_key_is_1_to_n_in_order_whatever_the_partitioning(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, *range(50)]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, u int")
    for parts in (1, 7):
        keyed = dense_key(df.repartition(parts), "key", ["k", "u"]).collect()
        expected = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
        got = sorted(keyed, key=lambda r: r.key)
        assert [r.key for r in got] == list(range(1, len(rows) + 1))
        assert [(r.k, r.u) for r in got] == expected


def test_first_by_keeps_whole_rows_and_groups_nulls(spark):
    rows = [("a", 2, "late"), ("a", 1, "early"), (None, 5, "n5"), (None, 4, "n4"), ("b", 1, None)]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = {r.k: (r.o, r.v) for r in first_by(df, ["k"], ["o"]).collect()}
    assert got == {"a": (1, "early"), None: (4, "n4"), "b": (1, None)}


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_label = {}
    for n, label in edges:
        by_label.setdefault(label, []).append(n)
    for members in by_label.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(c) for c in comps.values() for n in c}


def test_components_match_union_find_including_long_chains(spark):
    rng = random.Random(11)
    nodes = [f"c{i:03d}" for i in range(120)]
    edges = [(f"c{i:03d}", f"chain{i}") for i in range(40)] + [(f"c{i + 1:03d}", f"chain{i}") for i in range(40)]
    edges += [(rng.choice(nodes), f"name{rng.randrange(60)}") for _ in range(80)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "node string, label string"),
    )
    assert {r.node: r.component for r in got.collect()} == _union_find(nodes, edges)


def test_components_of_isolated_nodes(spark):
    got = connected_components(spark.createDataFrame([("x",), ("y",)], "node string"),
                               spark.createDataFrame([], "node string, label string"))
    assert sorted((r.node, r.component) for r in got.collect()) == [("x", "x"), ("y", "y")]


def test_long_chain_settles_in_few_rounds(spark):
    order = list(range(600))
    random.Random(4).shuffle(order)
    links = [(n, k) for k in range(599) for n in order[k:k + 2]]
    edges = spark.createDataFrame(links, "node long, label long")
    found = connected_components(edges.select("node"), edges, max_rounds=9)
    assert found.count() == 600 and found.where("component <> 0").isEmpty()
