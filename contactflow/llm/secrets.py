"""Secrets in documents, told apart by who holds them.

Patterns find candidate credentials. The same value in the hands of many
owners is an example that people copy; a value that only one or two owners
have may open something. So candidate hashes are counted over the whole
corpus by distinct repositories and owners. One owner's key may be in several of
their repositories and still open something; what fills a great many of them is
a placeholder that comes with a template.
All work is done in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.llm.scratch import saved
from contactflow.llm.spans import apart, matches, placed, replaced

PATTERNS = {
    "assign": r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{24,}",
    "other": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}",
}
BASE = ("assign", "access", "hex")
# A part of a path or URL that is made of words and numbers, with the slash before it.
WORDY = r"(?:^|/)(?:[_-]?(?:[A-Z]*+[a-z]{2,}+|[A-Z]{2,}+|[0-9]++))++(?=/|$)"
MAX_OWNERS = 2
MAX_REPOSITORIES = 50


def _is_path(value: Column) -> Column:
    """Whether at least half of a value with slashes is words and numbers between them; keys have slashes at random places."""
    return value.contains("/") & (2 * F.char_length(F.regexp_replace(value, WORDY, "")) <= F.char_length(value))


def _kept(kind: str, value: Column) -> Column:
    if kind == "assign":
        return F.char_length(F.regexp_extract(value, PATTERNS["assign"], 1)) >= 6
    if kind == "access":
        return F.char_length(value) >= 20
    if kind == "other":
        return value.rlike("[A-Z]") & value.rlike("[a-z]") & value.rlike("[0-9]") & ~_is_path(value)
    return F.lit(True)


def _secret(kind: str, value: Column) -> Column:
    return F.regexp_extract(value, PATTERNS["assign"], 1) if kind == "assign" else value


def _candidates_of(kind: str, order: int) -> Column:
    spans = placed(F.col("text"), F.col(kind), PATTERNS[kind])
    return F.transform(F.filter(spans, lambda s: _kept(kind, s["value"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"),
        F.xxhash64(_secret(kind, s["value"])).alias("secret")))


def candidates(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, owner, repository, spans) per document, from doc_id, text, owner and repository.

    spans holds place, kind and secret hash of every candidate; it is empty for
    a null text. text_key and doc_id together name a document's content.
    """
    found = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "owner", "repository", "text",
                             *[matches(F.col("text"), p).alias(k) for k, p in PATTERNS.items()])
    shaped = [_candidates_of(kind, order) for order, kind in enumerate(PATTERNS)]
    return found.select("doc_id", "text_key", "owner", "repository", F.array_sort(F.concat(*shaped)).alias("spans"))


def ownership(found: DataFrame) -> DataFrame:
    """(secret, repositories, owners): how widely each candidate is held. A null owner counts as one."""
    held = found.select(F.explode("spans.secret").alias("secret"), F.coalesce("owner", F.lit("")).alias("owner"),
                        F.coalesce("repository", F.lit("")).alias("repository"))
    per_owner = held.groupBy("secret", "owner", "repository").agg(F.lit(1)).groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return per_owner.groupBy("secret").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))


def scanned(documents: DataFrame, max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """(doc_id, text_key, spans, live) per document.

    live marks spans whose secret has at most max_owners owners and is in at most
    max_repositories repositories. Spans of kind `other` are kept only if live. Equal rows of documents give equal rows here.
    """
    found = saved(candidates(documents), "secret-spans")
    flagged = (found.select("doc_id", "text_key", F.explode("spans").alias("span")).distinct()
               .join(ownership(found), F.col("span.secret") == F.col("secret"))
               .select("doc_id", "text_key", "span",
                       ((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)).alias("live"))
               .filter((F.col("span.kind") != "other") | F.col("live")))
    spans = flagged.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct(
        "span.start", "span.order", "span.end", "span.kind", "live"))).alias("spans"))
    return found.select("doc_id", "text_key").join(spans, "text_key", "left").select(
        "doc_id", "text_key", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def redacted(documents: DataFrame, by: str = "[SECRET]", max_owners: int = MAX_OWNERS) -> DataFrame:
    """documents with live secrets replaced in text; widely copied examples stay."""
    held = documents.select("doc_id", "text", F.col("source").alias("owner"), F.concat_ws("/", "source", "lang").alias("repository"))
    live = F.transform(F.filter("spans", lambda s: s["live"]),
                       lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(by).alias("by")))
    cuts = (scanned(held, max_owners).select("text_key", apart(live).alias("cuts")).filter(F.size("cuts") > 0)
            .groupBy("text_key").agg(F.first("cuts").alias("cuts")))
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.xxhash64("doc_id", "text").alias("text_key"))
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(replaced(F.col("row.text"), F.col("cuts")))
    return rows.join(cuts, "text_key", "left").select(
        *[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in documents.columns])


def secret_scan(spark, tables_dir: str) -> DataFrame:
    """Every document's secrets by kind and place, with how many look live."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = scanned(documents.select("doc_id", "text", F.col("source").alias("owner"),
                                     F.concat_ws("/", "source", "lang").alias("repository")))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[of(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "other")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
