"""The toxicity classifier: its kernel against a plain loop, and its reach on made-up insults."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from contactflow.llm import toxicity

# Made-up words that mark a text as toxic in these tests, with endings and characters put in between.
INSULTS = ["blorgon", "vextrash"]


def word(rng):
    return "".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(2, 9)))


def text(rng, n, *more):
    found = [word(rng) for _ in range(n)] + list(more)
    rng.shuffle(found)
    return " ".join(found)


def plain_words(value):
    texts = toxicity.plain(pa.array([value, "next one"]))
    return [bytes(texts.data[a:b]).decode() for a, b in zip(texts.start[: texts.first[1]], texts.end[: texts.first[1]])]


def test_marks_go_and_spaced_letters_join():
    assert plain_words("Fool! (fool), f.o.o.l f o o l  fo-ol É") == ["fool", "fool", "foolfool", "fo-ol", "É"]
    assert plain_words("a") == ["a"] and plain_words("") == plain_words(None) == plain_words("?! ..") == []


def test_kernel_equals_a_plain_loop():
    words = ["abcd", "xabcdabcd", "a", "été", "aabbccdd"]

    def features(w):
        raw, out = b" " + w.encode() + b" ", {}
        norm = 0.0
        for at in combinations(range(len(raw)), 4):
            if at[3] - at[0] < toxicity.SPAN:
                value = toxicity.GAP ** (at[3] - at[0] - 3)
                out[bytes(raw[i] for i in at)] = out.get(bytes(raw[i] for i in at), 0) + value
                norm += value**2
        return {k: v / np.sqrt(norm + 1e-9) for k, v in out.items()}

    owner, key, value = toxicity.subsequences(toxicity.plain(pa.array(words)))
    for i, w in enumerate(words):
        got = {}
        for k, v in zip(key[owner == i].tolist(), value[owner == i].tolist()):
            run = int(k).to_bytes(4, "little")
            got[run] = got.get(run, 0) + v
        want = features(w)
        assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want), w


def labelled(spark, folder, rng, n=400):
    rows = [(i, text(rng, rng.choice([8, 30, 100, 1500]), *(f"{rng.choice(INSULTS)}{rng.choice(['', 's', 'ito'])}" for _ in range(2 if i % 4 == 0 else 0)))) for i in range(n)]
    odd = [None, "", " \n", "?!", text(rng, 20000), text(rng, 30), "you b.l.o.r.g.o.n and bl*orgon, vex-trash", rows[0][1], rows[0][1]]
    rows += [(n + i, t) for i, t in enumerate(odd)]
    (spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS score", "1 AS toxic")
     .write.parquet(f"{folder}/documents.parquet"))
    labels = [(i, int(i % 4 == 0)) for i in range(n)] + [(None, 1), (3, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_insults_are_found_whole_gapped_and_inflected(spark, tmp_path):
    labelled(spark, tmp_path, random.Random(4))
    got = {r.doc_id: r for r in toxicity.toxicity_scores(spark, str(tmp_path)).collect()}
    assert len(got) == 409 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    held = [r for r in got.values() if r.held_out and r.doc_id < 400]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.97
    assert [got[400 + i].predicted for i in range(9)] == [0, 0, 0, 0, 0, 0, 1, 1, 1]
    assert got[0].score == got[407].score == got[408].score


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    machine = toxicity.fit(toxicity.labelled_texts(docs, none))
    assert machine is None and toxicity.scored(docs, machine).first().score == 0.5
    assert toxicity.scored(docs.limit(0), machine).count() == 0
