"""Every corpus operator on empty tables, and on repeated rows, very long texts and extra columns with clashing names."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from contactflow.llm import (conversation_repair, decontamination, lm_scoring, main_text, mixing, ngram_join, quality_classifier,
                             quality_rules, ranked_search, secrets, surrogates, toxicity, warc)
from contactflow.llm.page_layouts import labelled_page

# Names that operators give to columns of their own.
CLASHING = ("n_words", "kept", "probability", "size", "copies", "target", "label", "n", "spans", "text_key", "row", "cuts", "owner",
            "repository", "score", "form", "value", "set_key", "component_id", "mix_key", "salt", "node")


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(2, 8)))
    plain = [" ".join(word() for _ in range(40)) for _ in range(6)]
    return [None, "", " \n", "yes", " ".join(word() for _ in range(20_000)), "x" * 100_000, *plain]


@pytest.fixture(scope="module", params=["empty", "odd"])
def tables(request, spark, tmp_path_factory):
    """A folder with documents, labels, benchmark, pages and conversations; each odd row is there three times."""
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = odd_texts()
    made = {
        "documents": spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)],
                                           "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, i % 2, i % 2) for i in range(len(texts))], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(0, "yes"), (1, None), (2, ""), (3, texts[6][:100])], "item_id long, text string"),
        "pages": spark.createDataFrame([(i, None, t and f"<p>{t}</p>") for i, t in enumerate(texts)], "page_id long, url string, html string"),
        "conversations": spark.createDataFrame([(i // 3, i % 3, "user" if i % 2 else None, t) for i, t in enumerate(texts)],
                                               "conv_id long, turn int, role string, text string"),
    }
    for name, df in made.items():
        df = df.limit(0) if request.param == "empty" else df.union(df).union(df) if name != "pages" else df
        df.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHING]).write.parquet(f"{folder}/{name}.parquet")
    return request.param, folder


QUERIES = [mixing.source_mix, surrogates.pseudonymised_documents, lm_scoring.closeness_to_good_text, ngram_join.document_groups,
           warc.archived_pages, main_text.main_texts, quality_classifier.quality_scores, quality_rules.quality_rules, secrets.secret_scan,
           toxicity.toxicity_scores]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_one_row_for_each_row(spark, tables, query):
    kind, folder = tables
    source = "pages" if query in (warc.archived_pages, main_text.main_texts) else "documents"
    assert query(spark, folder).count() == spark.read.parquet(f"{folder}/{source}.parquet").count()


def test_passages(spark, tables):
    kind, folder = tables
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_passages(spark, folder).collect()}
    assert found == (set() if kind == "empty" else {(3, 0), (6, 3)})


def test_search(spark, tables):
    kind, folder = tables
    found = ranked_search.benchmark_neighbours(spark, folder).collect()
    assert (kind == "empty") == (not found)


def test_conversations(spark, tables):
    kind, folder = tables
    report = conversation_repair.repair_report(spark.read.parquet(f"{folder}/conversations.parquet"))
    assert report.count() == (0 if kind == "empty" else 4)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_keep_columns(spark, tables, name, stage):
    _, folder = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    assert all(r[c] == f"own {c}" for r in out.select(*CLASHING).distinct().collect() for c in CLASHING)


def test_tags_left_open_take_linear_time():
    start = time.process_time()
    for page in ("<a " * 200_000, "<a b='" * 100_001, "<!" * 200_000, "<" + "a" * 200_000, '<a b="' + "<a " * 200_000):
        main_text.blocks(page)
    assert time.process_time() - start < 10


def test_text_after_stray_quotes_stays():
    page = """<div class="a""><p title=it's>One</p><p title="two>Two</p><p>Three</p>"""
    assert [b.text for b in main_text.blocks(page)] == ["One", "Two", "Three"]


def test_layouts_keep_their_blocks():
    for seed in range(20):
        page, texts = labelled_page(seed)
        assert texts <= {b.text for b in main_text.blocks(page)}
