"""Phone-linked households against a brute-force union-find."""

from __future__ import annotations

import random

from contactflow.plans.households import linked_groups


def brute_force(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_phone = {}
    for node, phone in links:
        find(node)
        by_phone.setdefault(phone, []).append(node)
    for nodes in by_phone.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def check(spark, links):
    df = spark.createDataFrame(links, "CLIENTE_ID bigint, phone string")
    got = {r.CLIENTE_ID: (r.group_id, r.group_size)
           for r in linked_groups(df, "CLIENTE_ID", "phone").collect()}
    assert got == brute_force(links)


def test_random_graphs(spark):
    rng = random.Random(7)
    links = [(rng.randint(1, 300), f"p{rng.randint(1, 260)}") for _ in range(400)]
    check(spark, links)


def test_long_chain_and_hot_phone(spark):
    chain = [(i, f"c{i}") for i in range(1, 80)] + [(i + 1, f"c{i}") for i in range(1, 80)]
    hot = [(1000 + i, "hot") for i in range(200)]
    alone = [(5000, "solo"), (5001, "solo2")]
    check(spark, chain + hot + alone)


def test_star_forest_check(spark):
    from contactflow.plans.households import is_star_forest

    def edges(pairs):
        return spark.createDataFrame(pairs, "src bigint, dst bigint")

    assert is_star_forest(edges([(2, 1), (3, 1), (9, 7)]))
    assert not is_star_forest(edges([(3, 2), (2, 1)]))
    assert not is_star_forest(edges([(3, 1), (3, 2)]))
    assert is_star_forest(edges([]))
