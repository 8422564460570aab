"""Corpus operators on small made-up rows, odd ones included, against brute-force versions and round trips."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contactflow.llm import (decontamination, lm_scoring, main_text, mixing, ngram_join, quality_classifier, quality_rules,
                             secrets, surrogates, warc)
from contactflow.llm.arrays import Texts, shingles
from contactflow.llm.page_layouts import labelled_page
from contactflow.llm.spans import matches, placed
from contactflow.llm.statistics import counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t ", "one", "ONE", "é", "a " * 3000, "\x00 b", "x y", "same text here"] + ["same text here"] * 3


def split(text: str | None) -> list[str]:
    return [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]


def test_counts_match_plain_python():
    rng = random.Random(1)
    texts = ODD + ["\n".join(rng.choice(["a b c d e f g h", "x #* <b>", "", "é è"]) for _ in range(rng.randint(0, 9))) for _ in range(60)]
    got = counts(Texts.of(pa.array(texts, pa.string())))
    for i, text in enumerate(texts):
        w = split(text)
        lines = [x for x in (text or "").split("\n") if split(x)]
        windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        covered = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(8)} if len(w) < 200 else set(range(len(w)))
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(int(got[c][i]) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want, text


def test_quality_rules_learn_and_keep_columns(spark):
    rng = random.Random(2)
    good = [words(rng, 40) for _ in range(60)]
    bad = [" ".join(w + "***" for w in words(rng, 40).split()) for _ in range(60)]
    docs = documents(spark, good + bad + ODD).withColumn("kept", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(5, None)], "doc_id long, quality int")
    model = quality_rules.fit_ngram_model(quality_rules.labelled_sample(docs, labels))
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs, model).collect()}
    assert sum(kept[i] for i in range(60)) >= 58 and not any(kept[i] for i in range(60, 120 + len(ODD)))
    assert quality_rules.judge(docs.limit(0), None).count() == 0


def test_quality_scores_hold_out(spark, tmp_path):
    rng = random.Random(3)
    texts = [words(rng, 50) if i % 2 else words(rng, 50).upper() for i in range(300)] + ODD
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    got = quality_classifier.quality_scores(spark, str(tmp_path)).collect()
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 300]
    assert np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.95


def groups_by_brute_force(texts):
    sets = []
    for t in texts:
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    label = list(range(len(texts)))
    changed = True
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    base = [words(rng, rng.choice((30, 80, 200))).split() for _ in range(6)]
    passage = words(rng, 60)
    texts = list(ODD)
    for k in range(150):  # versions with 0 to 8 changed words, and texts that share a passage
        w = list(base[k % 3])
        for _ in range(rng.randint(0, 8)):
            w[rng.randrange(len(w))] = f"w{rng.randrange(10**6)}"
        texts.append(" ".join(w))
    texts += [f"{passage} {words(rng, rng.choice((5, 12, 40)))}" for _ in range(60)]
    got = ngram_join.near_duplicates(documents(spark, texts).select("doc_id", "text"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == groups_by_brute_force(texts)


def test_repeated_rows_do_not_link_unlike_documents(spark):
    rng = random.Random(9)
    texts = []
    for _ in range(20):  # pairs that share a third to two thirds of their shingles
        w = words(rng, 90).split()
        texts += [" ".join(w), " ".join(w[: rng.randrange(50, 70)] + words(rng, 30).split())]
    docs = documents(spark, texts).select("doc_id", "text")
    got = ngram_join.near_duplicates(docs.union(docs).union(docs)).collect()
    assert len(got) == 3 * len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_brute_force(texts)


def test_near_duplicates_of_no_documents(spark):
    assert ngram_join.near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_shingles_are_distinct_per_text():
    owner, found = shingles(Texts.of(pa.array(["a b c d e a b c d e f", None, "a b"])))
    assert np.bincount(owner, minlength=3).tolist() == [6, 0, 1] and len(set(found.tolist())) == 7


def test_mix_comes_near_targets_and_repeats(spark):
    rng = random.Random(5)
    docs = documents(spark, [words(rng, rng.randint(1, 60)) for _ in range(900)] + ODD)
    sized = docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    rows = mixing.with_copies(sized).collect()
    assert len(rows) == 900 + len(ODD) and all(0 <= r.copies <= 2 for r in rows)
    total = sum(r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
    for source in ("a", "b", None):
        mine = [r for r in rows if r.source == source]
        assert sum(r.copies * r.size for r in mine) == pytest.approx(mine[0].target, rel=0.02)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.with_copies(sized).collect()))
    assert mixing.mixed(docs).count() == sum(r.copies for r in rows) and mixing.mixed(docs).columns == docs.columns


def test_balanced_rates_equal_a_plain_solver(spark):
    rng = random.Random(8)
    sizes = {"a": [rng.randint(0, 400) for _ in range(80)], "b": [rng.randint(1, 9) for _ in range(30)] + [900], "c": [5, 5], "d": [7]}
    wanted = {"a": 0.4, "b": 1.9, "c": 2.0, "d": 0.0}
    sized = spark.createDataFrame([(k, s) for k, ss in sizes.items() for s in ss], "mix_key string, size long")
    targets = spark.createDataFrame([(k, len(s), sum(s), wanted[k] * sum(s)) for k, s in sizes.items()],
                                    "mix_key string, docs long, source_size long, target double")
    got = {r.mix_key: r for r in mixing.balanced_rates(sized, targets).collect()}
    assert got["c"].tilt == np.inf and got["d"].tilt is None
    for key in "ab":
        x, low, high = np.array(sizes[key], float), -50.0, 50.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if (np.minimum(2, np.exp(np.minimum(middle * x, 9))) * x).sum() < wanted[key] * x.sum() else (low, middle)
        assert got[key].tilt / got[key].mean == pytest.approx(low, rel=1e-4) and abs(low) > 1e-4


def test_probability_never_falls_with_the_score():
    rng = np.random.default_rng(9)
    for n in [2, *rng.integers(1, 40, 50)]:
        good, weight = (np.array([0.9, 1.0]), np.array([1000, 3])) if n == 2 else (rng.random(n), rng.integers(1, 2000, n))
        _, curve = quality_classifier.rising_curve(np.arange(n) / n, good, weight)
        assert (np.diff(curve) >= 0).all() and 0 < curve[0] <= curve[-1] < 1


# Made-up credentials for the test.
KEY = "AKIA" + "ABCDEFGH12345678"
SECRETS = [f"x {KEY} y", 'Token = "' + "0a" * 20 + '"', "password: abc", "secret: token \"= abcdefg", f"{KEY}", "api-key", "é " + KEY + " API_KEY=zzzzzz"]


def test_secret_places_match_plain_python(spark):
    texts = SECRETS + ODD
    docs = documents(spark, texts, ("a", "b", "c", "d")).withColumn("owner", F.col("source")).withColumn("repository", F.col("source"))
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in secrets.scanned(docs).collect()}
    for i, text in enumerate(texts):
        want = []
        for order, (kind, pattern) in enumerate(secrets.PATTERNS.items()):
            for m in re.finditer("[0-9a-f]+" if kind == "hex" else pattern, text or ""):
                if kind == "assign" and len(m[1]) >= 6 or kind == "access" and len(m[0]) >= 20 or kind == "hex" and len(m[0]) >= 24:
                    want.append((m.start(), order, m.end(), kind))
        assert got[i] == [(s, e, k) for s, _, e, k in sorted(want)], text


def test_widely_copied_secrets_stay(spark):
    own, shared = "AKIA" + "Z" * 16, "AKIA" + "Q" * 16
    docs = documents(spark, [f"use {shared} here"] * 5 + [f"my {own} key"], tuple("abcdef"))
    texts = {r.doc_id: r.text for r in secrets.redacted(docs).collect()}
    assert texts[5] == "my [SECRET] key" and texts[0] == f"use {shared} here"


def test_placeholders_in_very_many_repositories_stay(spark):
    own, template = "AKIA" + "Z" * 16, "AKIA" + "Q" * 16  # made-up keys
    rows = [(i, f"{own if i < 9 else template} x", "one owner", f"repository {i}") for i in range(100)]
    found = secrets.scanned(spark.createDataFrame(rows, "doc_id long, text string, owner string, repository string")).collect()
    assert all(s.live == (r.doc_id < 9) for r in found for s in r.spans if s.kind == "access")


def test_keys_with_slashes_are_told_from_paths(spark):
    rng = random.Random(11)
    # Made-up keys for the test.
    keys = [base64.b64encode(rng.randbytes(n)).decode() for n in (30, 48) for _ in range(300)]
    keys = [k for k in keys if "/" in k and "+" not in k]
    paths = ["home/User1/Projects/MyApp2/src/main/README", "com/2024/05/17/How-to-bake-Bread-at-home", "/usr/lib/python3/site-packages/Crypto/Cipher"]
    docs = documents(spark, [f"aws_secret_access_key = {k}" for k in keys] + [f"see {p}" for p in paths])
    texts = {r.doc_id: r.text for r in secrets.redacted(docs).collect()}
    masked = [texts[i] == "aws_secret_access_key = [SECRET]" for i in range(len(keys))]
    assert np.mean(masked) > 0.98
    assert [texts[len(keys) + i] for i in range(len(paths))] == [f"see {p}" for p in paths]


def test_surrogates_keep_form_and_identity(spark):
    # Made-up people and numbers.
    texts = ["Mail ann.b1@site.org or +1 (555) 123-4567.", "ann.b1@site.org at 10.0.0.7, card 4111111111111111", "Maria Lopes met Иван Петров", *ODD]
    got = {r.doc_id: r.text for r in surrogates.pseudonymised(documents(spark, texts), "k").collect()}
    mail = re.search(r"\S+@\S+", got[0])[0]
    assert "ann" not in got[0] and got[1].startswith(mail) and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.$", got[0])
    digits = [int(c) for c in re.search(r"\d{16}", got[1])[0]]
    assert sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    first, last = got[2].split(" met ")
    assert first.split()[0] in surrogates.NAMES["female"] and last.split()[0] in surrogates.NAMES["male_cyrillic"]
    assert [got[3 + i] for i in range(len(ODD))] == ODD
    values = spark.range(3000).select(F.lit("ip").alias("kind"), F.concat(F.lit("10.1."), F.col("id") % 250, F.lit("."), F.col("id") % 251).alias("value")).distinct()
    made = surrogates.surrogates(values, "k").collect()
    assert len({r.by for r in made}) == len(made) == values.count()


def test_people_and_phones_in_many_forms(spark):
    # Made-up people and numbers.
    texts = ["Yesterday William Smith met Giulia Rossi. Smith left.", "Maria da Silva, then Silva and Maria", "JOHN F. KENNEDY came",
             *(f"call {n} now" for n in ("+55 51 99999-9999", "+44 20 7946 0958", "+14155550123", "(51) 99999-9999")), "The Old Town of New York"]
    got = [r.text for r in surrogates.pseudonymised(documents(spark, texts), "k").orderBy("doc_id").collect()]
    smith = re.fullmatch(r"Yesterday (\w+) (\w+) met (\w+) (\w+)\. (\w+) left\.", got[0])
    assert smith[2] == smith[5] != "Smith" and smith[4] != "Rossi"
    silva = re.fullmatch(r"(\w+) da (\w+), then (\w+) and (\w+)", got[1])
    assert silva[2] == silva[3] != "Silva" and silva[1] == silva[4]
    assert "KENNEDY" not in got[2] and got[7] == texts[7]
    for before, after in zip(texts[3:7], got[3:7], strict=True):
        assert before != after and re.sub("[0-9]", "0", before) == re.sub("[0-9]", "0", after)


def test_surrogates_of_extreme_texts(spark):
    # Made-up people and addresses.
    texts = [" ".join(["Aba Wor Tes Lum"] * 5000), "x" * 1_000_000, "Maria Παπαδοπούλου saw Anna 王 and José Muñoz", "a-" * 20_000 + "a@" + "b." * 20_000,
             " ".join(["Old New Fit Tall"] * 3) + " Anna Souza " + "Up Down " * 9, "n" * 50_000 + "@x.com", "Ann.b@x.org. " * 20_000]
    got = {r.doc_id: r for r in surrogates.pseudonymised(documents(spark, texts), "k").collect()}
    assert [got[i].text for i in (0, 1)] == texts[:2] and got[6].n_replaced == 20_000 and "Ann.b" not in got[6].text
    assert not re.search(r"Παπαδοπούλου|王|Muñoz|Maria\b", got[2].text) and re.search(r"[α-ω]+ saw \w+ [一-龥] and", got[2].text)
    assert "Souza" not in got[4].text


def test_short_values_all_get_surrogates(spark):
    values = spark.createDataFrame([("email", f"a@d{i}.com") for i in range(100)] + [("name", f"Maria {c}") for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"],
                                   "kind string, value string")
    made = surrogates.surrogates(values, "k").collect()
    assert len(made) == 126 == len({r.by for r in made}) and not {r.by for r in made} & {r.value for r in made}


def test_places_of_very_many_matches(spark):
    text = "".join(f"{'é' * (i % 3)}{i}" for i in range(3000)) + "x"
    df = spark.createDataFrame([(text,), ("none",), (None,)], "t string")
    rows = [r[0] for r in df.select(placed(F.col("t"), matches(F.col("t"), "[0-9]+"), "[0-9]+")).collect()]
    assert [tuple(s) for s in rows[0]] == [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", text)] and rows[1] == rows[2] == []


def test_warc_round_trip(spark, tmp_path):
    html = [None, "", "é" * 50_000, "a\r\n\r\nWARC/1.1\r\n", "twin", "twin", "x" * 8192]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://e.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"), segment_bytes=1000)
    got = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        r, payload = got[f"<urn:page:{i}>"], (h or "").encode()
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        twin = {1: 0, 5: 4}.get(i)
        assert (r.record_type, r.refers_to) == (("response", None) if twin is None else ("revisit", f"<urn:page:{twin}>"))
        assert r.payload == (payload if twin is None else None)


def test_missing_segment_gives_no_payload(spark):
    rows = [("<a>", "response", None, None, None, None, 1, None, bytearray(b"ab")), ("<a:3>", "continuation", None, None, None, "<a>", 3, 6, bytearray(b"ef"))]
    assert warc.joined_segments(spark.createDataFrame(rows, warc.RECORD)).first().block is None


@pytest.fixture(scope="module")
def page_model():
    return main_text.fit(map(labelled_page, range(300)))


def test_main_text_on_unseen_layouts(page_model):
    right = total = 0
    for seed in range(5000, 5200):
        page, texts = labelled_page(seed)
        found = main_text.blocks(page)
        right += sum(bool(y) == (b.text in texts) for b, y in zip(found, page_model.labels(found), strict=True))
        total += len(found)
    assert right / total > 0.98


def test_main_text_decodes_and_survives_odd_pages(page_model):
    page = "<body><nav><a href=/>Home</a></nav><article><h1>A &amp;  B</h1><p>One\n two &eacute;<br>three.</p><script>x('</p>')</script></article><footer>&copy; Us</footer>"
    assert page_model.text(page) == "A & B\n\nOne two é three."
    assert [page_model.text(x) for x in (None, "", "<", "<!--", "<div class='")][:2] == ["", ""]


def test_edited_passages_are_found(spark):
    rng = random.Random(6)
    items = [words(rng, rng.randint(15, 50)) for _ in range(40)]
    texts, want = list(ODD), {}
    for k in range(200):
        item = k % len(items)
        text = list(items[item])
        for _ in range(int(0.05 * len(text)) if k % 2 else 0):
            text[rng.randrange(len(text))] = rng.choice("xyz")
        want[len(texts)] = item
        texts.append(f"{words(rng, 30)} {''.join(text).upper()}\n{words(rng, 30)}")
    clean = len(texts)
    texts += [words(rng, 100) for _ in range(100)]
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.passages(documents(spark, texts), benchmark).collect()}
    assert np.mean([x in found for x in want.items()]) > 0.95 and all(d < clean for d, _ in found)
    exact = {(d, i) for k, (d, i) in enumerate(want.items()) if k % 2 == 0}
    assert exact <= found
    kept = {r.doc_id for r in decontamination.without_passages(documents(spark, texts), benchmark).collect()}
    assert kept == set(range(len(texts))) - {d for d, _ in found}


def test_short_items_are_found(spark):
    rng = random.Random(10)
    items = [("".join(rng.choice("abcdefgh") for _ in range(n // 2)) + " " + "".join(rng.choice("ijklmnop") for _ in range(n - n // 2 - 1)))
             for n in range(9, 20)]
    texts = ["", None] + [f"{words(rng, 20)} ({item.upper()}) {words(rng, 20)}" if k % 2 else item for k, item in enumerate(items)] + [words(rng, 50)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.passages(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(k + 2, k, 0) for k in range(len(items))]


def test_tiny_items_are_whole_words(spark):
    items = ["no", "é", "a b c", "42", "No"]
    texts = ["no", "Say NO\nnow", "nothing, piano", "é", "x a  b\tc", "a b cd", "142 42", None, "", "no"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id) for r in decontamination.passages(docs, benchmark).collect()}
    assert found == {(0, 0), (0, 4), (1, 0), (1, 4), (3, 1), (4, 2), (6, 3), (9, 0), (9, 4)}
    kept = {r.doc_id for r in decontamination.without_passages(docs, benchmark).collect()}
    assert kept == set(range(len(texts))) - {0, 3, 9}


def test_loss_difference_prefers_the_target(spark):
    rng = random.Random(7)
    docs = documents(spark, [words(rng, 60) if i % 4 else words(rng, 60).translate(str.maketrans("abcde", "vwxyz")) for i in range(200)] + ODD)
    tables = lm_scoring.count_tables(docs.select("text", (F.col("doc_id") % 4 == 0).alias("target")))
    score = {r.doc_id: r.score for r in lm_scoring.loss_differences(docs, tables).collect()}
    assert max(score[i] for i in range(0, 200, 4)) < min(score[i] for i in range(200) if i % 4)
    assert score[200] is None and len(score) == 200 + len(ODD)


def test_ngram_counts_are_exact(spark):
    rng = random.Random(8)
    texts = ["".join(chr(rng.randrange(33, 127)) for _ in range(5_000)) for _ in range(30)] + ODD  # made-up noise with many distinct n-grams
    docs = documents(spark, texts).select("text", (F.col("doc_id") % 3 == 0).alias("target"))
    want = [Counter(), Counter()]
    for i, text in enumerate(texts):
        data = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()
        for n in range(5):
            grams = Counter((n << 32) + int.from_bytes(data[k : k + n], "little") for k in range(len(data) - n + 1 - (n == 0)))
            want[0].update(grams)
            if i % 3 == 0:
                want[1].update(grams)
    got = lm_scoring.count_tables(docs).toArrow().to_pydict()
    assert dict(zip(got["ngram"], got["n"], strict=True)) == want[0]
    assert {k: n for k, n in zip(got["ngram"], got["n_target"], strict=True) if n} == want[1]


def test_pipeline_on_small_tables(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == docs.columns and 0 < out.select("doc_id").distinct().count() < docs.count()
