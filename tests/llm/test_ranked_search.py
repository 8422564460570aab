"""Ranked search against a plain scan of every document, on made-up rows and on the smallest tables."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from contactflow.llm import ranked_search
from contactflow.llm.scratch import saved

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def by_scanning(docs, items, best=10):
    held = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n_docs, n_terms = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        found = []
        for i, c, n in held:
            m = 10 + 90 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) & c.keys())
            if score > 0:
                found.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


def searched(spark, docs, items, **kw):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    index = saved(ranked_search.build_index(docs), "term-index")
    found = ranked_search.search(index, spark.createDataFrame(items, "item_id long, text string"), **kw)
    return sorted(tuple(r) for r in found.collect())


def test_equals_a_scan_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 2000)
    rng = random.Random(1)
    vocabulary = ["the", "of", "and", "Été", "x1"] + ["".join(rng.choice("abcde") for _ in range(3)) for _ in range(80)]
    text = lambda n: " ".join(rng.choice(vocabulary[: rng.choice([5, 85])]) for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?!"), (303, "The-THE_the"), (304, text(20000)), (None, "the of")]
    docs += [(i, "same of the and") for i in range(400, 420)]
    items = [(i, text(12)) for i in range(25)] + [(90, None), (91, ""), (92, "unheard"), (93, "the"), (0, "same of the")]
    assert searched(spark, docs, items + items[:3]) == by_scanning(docs, items)
    assert searched(spark, docs, items, best=3) == by_scanning(docs, items, 3)


def test_many_queries_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 20)
    docs = [(i, f"w{i} w{i % 3}") for i in range(12)]
    items = [(i, f"w{i % 3} w{i}") for i in range(8)]
    assert searched(spark, docs, items) == by_scanning(docs, items)


def test_empty_tables(spark):
    assert searched(spark, [], [(1, "a")]) == [] and searched(spark, [(1, "a")], []) == []


def test_whole_table(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(os.path.join(sf0001, "benchmark.parquet")).select("item_id", "text").collect()]
    assert sorted(tuple(r) for r in ranked_search.benchmark_neighbours(spark, sf0001).collect()) == by_scanning(docs, items)


def test_limits_hold_and_pairs_tighten_them(spark):
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choice("abcdef") for _ in range(rng.randint(1, 9)))) for i in range(60)]
    row = ranked_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).first().asDict()
    queries = ranked_search.Queries.of(pa.table({"item_id": [0, 1], "text": ["a b c d e", "a b c d f"]}))
    block = ranked_search.Block(row, queries, queries.shared(), np.full(6, 1000), row["n_docs"], row["n_terms"])
    lists = np.argsort(block.highest, kind="stable")
    limits, total = block.limits(lists), np.zeros(len(docs), np.int64)
    for k, one in enumerate(lists):
        np.add.at(total, block.places[block.postings(one)], block.impacts[block.postings(one)])
        assert total.max() <= limits[k + 1] <= block.highest[lists[: k + 1]].sum()
    assert limits[-1] < block.highest.sum()
