"""Near-duplicate documents: an exact similarity join on word shingles by vertical partitioning.

All shingles have one global order: rare ones by hash, then frequent ones by
frequency. The order is cut into fragments. Two sets that are alike enough
must share a shingle among the first quarter of each (their prefixes), so only
prefixes look for partners; tasks hold a fragment of the order each, count the
partial overlaps they see, and the counts are summed per pair. Pairs whose sum
shows too little in common end there. For the rest, the whole sets are cut into
fragments, partial overlaps counted fragment by fragment, and summed exactly.

Equal sets are one set from the start. Shingles of large groups are frequent
ones. Their lists are never paired off: each set meets the list's leader, the
set with the smallest share of rarer shingles, which edited copies of one text
tend to be nearest to. Only sets that stay in different groups meet each other,
as far as their distances to the leader allow a link at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.arrays import Texts, chunks, mix, shingles
from contactflow.llm.scratch import saved
from contactflow.plans.households import SPREAD, component_labels, join_spread

SIMILARITY = 0.75
WORDS = 5
FREQUENT = 16
STRETCH = 5_000_000
MOST_FREQUENT = 1 << 20
FRAGMENTS = 4
DOUBT = 1e-12


def _sets(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner and hash of all shingles, and each text's set size and set key (equal sets, equal keys)."""
    owner, found = shingles(Texts.of(batch.column("text"), lower=True), words)
    size = np.bincount(owner, minlength=len(batch))
    key = np.zeros(len(batch), np.uint64)
    some = np.flatnonzero(size)
    if len(some):
        key[some] = np.add.reduceat(mix(found), np.cumsum(size)[some] - size[some])
    return owner, found, size, mix(key + size.astype(np.uint64)).astype(np.int64)


def shingle_sets(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """Rows of two kinds: (doc_id, text_key, set_key, n) per document and (shingle, n) for shingles met again in one stretch of texts."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        total = 0

        def often() -> pa.RecordBatch:
            met = np.concatenate(held)
            held.clear()
            met.sort()
            again = np.zeros(len(met) + 1, bool)
            again[1:-1] = met[1:] == met[:-1]
            first, last = np.flatnonzero(again[1:] & ~again[:-1]), np.flatnonzero(again[:-1] & ~again[1:])
            none = pa.nulls(len(first), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, none, pa.array(last - first + 1), pa.array(met[first].astype(np.int64))], names=names)

        names = ["doc_id", "text_key", "set_key", "n", "shingle"]
        for batch in chunks(batches):
            owner, found, size, key = _sets(batch, words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(key), pa.array(size),
                                              pa.nulls(len(batch), pa.int64())], names=names)
            new = np.zeros(len(batch), bool)
            new[np.unique(key, return_index=True)[1]] = True
            held.append(found[new[owner]])
            total += len(held[-1])
            if total > STRETCH:
                yield often()
                total = 0
        if held:
            yield often()

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        described, "doc_id long, text_key long, set_key long, n long, shingle long")


def frequent_shingles(described: DataFrame, least: int = FREQUENT, most: int = MOST_FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """At most `most` frequent shingles, sorted, and their frequencies. They only shape the order, not the result."""
    found = (described.filter("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= least).orderBy(F.desc("n"), "shingle").limit(most).toArrow())
    shingle, n = found["shingle"].to_numpy().astype(np.uint64), found["n"].to_numpy()
    order = np.argsort(shingle)
    return shingle[order], n[order]


def prefixes(documents: DataFrame, frequent: tuple[np.ndarray, np.ndarray], similarity: float, words: int) -> DataFrame:
    """(shingle, set_key, n, least, is_frequent): the shingles by which each set looks for partners.

    least is the overlap that two alike sets have among their rare prefix
    shingles, but for a chance of DOUBT: these are a random sample of the rare ones.
    For a frequent shingle it is how much of the set is left from there on.
    """
    known, times = frequent

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in chunks(batches):
            owner, found, size, key = _sets(batch, words)
            first = np.zeros(len(batch), bool)
            first[np.unique(key, return_index=True)[1]] = True
            first &= ~np.isin(key, seen) & (size > 0)
            seen = np.union1d(seen, key[first])
            mine = first[owner]
            owner, found = owner[mine], found[mine]
            at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
            rank = np.where(known[at] == found, times[at], 0) if len(known) else np.zeros(len(found), np.int64)
            order = np.lexsort((found, rank, owner))
            owner, found, rank = owner[order], found[order], rank[order]
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            prefix = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
            rare = np.bincount(owner[rank == 0], minlength=len(batch))
            sample = np.maximum(np.minimum(prefix, rare), 1)
            common = 1 - (1 - similarity) * size / np.maximum(rare, 1) - np.sqrt(-math.log(DOUBT) / 2 / sample)
            least = np.maximum(np.ceil(common * sample), 1).astype(np.int64)
            used = place < prefix[owner]
            left = size[owner] - place
            owner, found, rank, left = owner[used], found[used], rank[used], left[used]
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(key[owner]), pa.array(size[owner]),
                                              pa.array(np.where(rank > 0, left, least[owner])), pa.array(rank > 0)],
                                             names=["shingle", "set_key", "n", "least", "is_frequent"])

    return documents.select("text").mapInArrow(posted, "shingle long, set_key long, n long, least long, is_frequent boolean")


def partial_overlaps(posts: DataFrame, similarity: float) -> DataFrame:
    """(a, b, overlap, least, shingle): overlaps of sets per fragment of the order.

    Frequent shingles come out unpaired, as (shingle, a, least), with the set's size as overlap.
    """
    names = ["a", "b", "overlap", "least", "shingle"]

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((4, 0), np.int64)
        for batch in batches:
            often = batch.column("is_frequent").to_numpy(zero_copy_only=False)
            rows = np.stack([batch.column(c).to_numpy() for c in ("shingle", "set_key", "n", "least")])
            none = pa.nulls(int(often.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(rows[1, often]), none, *(pa.array(rows[k, often]) for k in (2, 3, 0))], names=names)
            rows = np.concatenate([rest, rows[:, ~often]], axis=1)
            last = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            rest, rows = rows[:, last:], rows[:, :last]
            yield pairs(rows)
        yield pairs(rest)

    def pairs(rows: np.ndarray) -> pa.RecordBatch:
        out, at, step = [], np.arange(rows.shape[1]), 0
        while len(at):
            step += 1
            at = at[at + step < rows.shape[1]]
            at = at[rows[0, at] == rows[0, at + step]]
            left, right = rows[1:, at], rows[1:, at + step]
            fits = (np.minimum(left[1], right[1]) >= similarity * np.maximum(left[1], right[1]) - 1e-9) & (left[0] != right[0])
            left, right = left[:, fits], right[:, fits]
            out.append(np.stack([np.minimum(left[0], right[0]), np.maximum(left[0], right[0]), np.minimum(left[2], right[2])]))
        found = np.concatenate(out, axis=1) if out else np.zeros((3, 0), np.int64)
        order = np.lexsort((found[1], found[0]))
        found = found[:, order]
        new = np.ones(found.shape[1], bool)
        new[1:] = (found[:2, 1:] != found[:2, :-1]).any(0)
        start = np.flatnonzero(new)
        count = np.diff(np.append(start, found.shape[1]))
        return pa.RecordBatch.from_arrays([pa.array(found[0, start]), pa.array(found[1, start]), pa.array(count),
                                           pa.array(found[2, start]), pa.nulls(len(start), pa.int64())], names=names)

    spread = F.when(F.col("is_frequent"), F.col("set_key")).otherwise(F.lit(0))
    return (posts.repartition("shingle", spread).sortWithinPartitions("shingle")
            .mapInArrow(paired, "a long, b long, overlap long, least long, shingle long"))


def overlaps(pairs: DataFrame, documents: DataFrame, sets: DataFrame, similarity: float, words: int) -> DataFrame:
    """(a, b, distance): the exact Jaccard distance of pairs of set keys, summed over fragments of the shingle order.

    sets gives each key's n and the doc_id and text_key of one document that has the set.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct().join(sets, "set_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            owner, found = shingles(Texts.of(batch.column("text"), lower=True), words)
            part = (found >> np.uint64(62)).astype(np.int64)
            edges = np.searchsorted(owner * FRAGMENTS + part, np.arange(len(batch) * FRAGMENTS + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_key").take(pa.array(np.repeat(np.arange(len(batch)), FRAGMENTS))),
                 pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(batch))),
                 pa.ListArray.from_arrays(edges, found.astype(np.int64))], names=["set_key", "fragment", "shingles"])

    # A document may be there several times, but its set counts once.
    whole = (documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
             .join(wanted.select("doc_id", "text_key", "set_key"), ["doc_id", "text_key"]).select("set_key", "text").distinct())
    parts = saved(whole.mapInArrow(cut, "set_key long, fragment int, shingles array<long>"), "set-fragments")
    left = parts.select(F.col("set_key").alias("a"), "fragment", F.col("shingles").alias("of_a"))
    right = parts.select(F.col("set_key").alias("b"), "fragment", F.col("shingles").alias("of_b"))
    counted = (pairs.select("a", "b").join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("overlap"))
               .groupBy("a", "b").agg(F.sum("overlap").alias("overlap")))
    n = lambda side: sets.select(F.col("set_key").alias(side), F.col("n").alias(f"n_{side}"))
    return counted.join(n("a"), "a").join(n("b"), "b").select(
        "a", "b", "overlap", (F.col("n_a") + F.col("n_b") - F.col("overlap")).alias("together"))


def _links(compared: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Edges between documents, the larger id first, for the pairs that are alike enough."""
    alike = compared.filter(100 * F.col("overlap") >= round(100 * similarity) * F.col("together"))
    doc = lambda side: sets.select(F.col("set_key").alias(side), F.col("doc_id").alias(f"doc_{side}"))
    return alike.join(doc("a"), "a").join(doc("b"), "b").select(
        F.greatest("doc_a", "doc_b").alias("src"), F.least("doc_a", "doc_b").alias("dst"))


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of documents (doc_id, text).

    component_id is the smallest doc_id that links lead to, the document's own
    included. Texts without words, and null ones, link with nothing.
    """
    described = saved(shingle_sets(documents, words), "shingle-sets")
    owned = described.filter("shingle IS NULL").select("doc_id", "set_key", "n")
    first = described.filter("n > 0 AND shingle IS NULL").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("n").alias("n"))
    sets = saved(first.select("set_key", "first.*", "n"), "distinct-sets")
    posts = prefixes(documents, frequent_shingles(described), similarity, words)
    partial = saved(partial_overlaps(posts, similarity), "partial-overlaps")
    rare = (partial.filter("b IS NOT NULL").groupBy("a", "b").agg(F.sum("overlap").alias("overlap"), F.first("least").alias("least"))
            .filter("overlap >= least").select("a", "b"))
    lists = partial.filter("shingle IS NOT NULL").select(
        "shingle", F.col("a").alias("set_key"), F.col("least").alias("rest"), (1 - F.col("least") / F.col("overlap")).alias("apart")).distinct()
    most_common = lists.groupBy("shingle").agg(F.min(F.struct("apart", "set_key"))["set_key"].alias("leader"))
    led = saved(join_spread(lists.drop("apart"), most_common, "shingle", "set_key"), "frequent-lists")
    stars = led.filter("set_key != leader").select(F.col("leader").alias("a"), F.col("set_key").alias("b"))
    compared = saved(overlaps(saved(rare.union(stars).distinct(), "similar-pairs"), documents, sets, similarity, words), "overlaps")
    links = saved(_links(compared, sets, similarity), "links")
    labels = component_labels(links)
    left = saved(_still_apart(led, compared, sets, labels, similarity), "pairs-left")
    if not left.isEmpty():
        more = _links(overlaps(left, documents, sets, similarity, words), sets, similarity)
        labels = component_labels(links.union(saved(more, "links")))
    classes = sets.join(labels, F.col("doc_id") == F.col("node"), "left").select("set_key", F.coalesce("label", "doc_id").alias("component_id"))
    return owned.join(classes, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _still_apart(led: DataFrame, compared: DataFrame, sets: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a frequent shingle's list that are in different groups and may still be alike.

    The Jaccard distance obeys the triangle inequality. So two sets can only be
    alike if their distances to the list's leader differ by no more than alike
    sets do. And enough of both must be left where their first common shingle stands.
    """
    far = 1 - similarity
    grouped = sets.join(labels, F.col("doc_id") == F.col("node"), "left").select("set_key", "n", F.coalesce("label", "doc_id").alias("label"))
    distance = compared.select("a", "b", (1 - F.col("overlap") / F.col("together")).alias("distance"))
    both = distance.union(distance.select("b", "a", "distance")).toDF("leader", "set_key", "distance")
    placed = led.join(grouped, "set_key").join(both, ["leader", "set_key"], "left").withColumn(
        "distance", F.when(F.col("set_key") == F.col("leader"), 0.0).otherwise(F.col("distance")))
    split = placed.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high").select("shingle")
    open_lists = join_spread(placed, split, "shingle", "set_key").withColumn("ring", F.floor(F.col("distance") / far))
    # One side of a list is spread over tasks by set, the other goes to each of them.
    left = open_lists.select("shingle", "ring", F.pmod(F.xxhash64("set_key"), F.lit(SPREAD)).cast("int").alias("share"), *[
        F.col(c).alias(f"{c}_a") for c in ("set_key", "n", "label", "distance", "rest")])
    right = open_lists.select("shingle", F.explode(F.array(F.col("ring"), F.col("ring") + 1)).alias("ring"),
                              *[F.col(c).alias(f"{c}_b") for c in ("set_key", "n", "label", "distance", "rest")])
    right = right.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    met = left.join(right, ["shingle", "ring", "share"]).filter(
        (F.col("label_a") != F.col("label_b")) & (F.abs(F.col("distance_a") - F.col("distance_b")) <= far + 1e-9)
        & (F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-9)
        & (F.least("rest_a", "rest_b") >= similarity / (1 + similarity) * (F.col("n_a") + F.col("n_b")) - 1e-9))
    pairs = met.select(F.least("set_key_a", "set_key_b").alias("a"), F.greatest("set_key_a", "set_key_b").alias("b")).distinct()
    return pairs.join(compared.select("a", "b"), ["a", "b"], "left_anti")


def without_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """documents with one row of each group of near duplicates, that with the smallest doc_id. Rows without doc_id stay."""
    named = documents.filter("doc_id IS NOT NULL")
    first = near_duplicates(named.select("doc_id", "text"), similarity).filter("doc_id = component_id").select("doc_id").distinct()
    return named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(documents.filter("doc_id IS NULL"))


def document_groups(spark, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
