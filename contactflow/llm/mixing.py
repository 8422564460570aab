"""Mixing sources to target weights by entropy balancing.

Every document gets an expected number of copies, its rate. Among all rates
that give each source its wanted words, the balanced ones stay closest to one
copy each in relative entropy. They are exponential in the document's size,
exp(tilt * size), up to the most copies allowed. The tilt of each source solves
a convex dual problem, found by Newton steps that are kept within known bounds.
Each step is one aggregation over a table of distinct sizes, not over documents.

Rates become whole copies along each source's documents in order of size:
a document gets as many copies as whole numbers are passed when its rate is
added to the sum so far. The sum starts at the fraction, of a few tried, that
brings the source's words nearest to its target. Documents that are large
against their source's target are rounded first, since one copy of them moves
the sum most; the others then balance what is left. Reruns give the same copies.

Odd input: a null text has no words; a null source is a source of its own;
repeated rows count as documents of their own; an empty table gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactflow.llm.scratch import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
SLICES = 256
UNIT = 1 << 20
STARTS = 32
LARGE = 50
CLOSE = 1e-7


def n_words(text: Column) -> Column:
    """The number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key(source: Column) -> Column:
    """The source as text that is never null and sorts by code point, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """(mix_key, docs, source_size, target) for rows (mix_key, size), one per source.

    Sources take the weights in turn. They share `share` times all words by
    weight; a source that would get over `most` times its own words gets just
    these, and the others share the excess by weight.
    """
    sources = sized.groupBy("mix_key").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy("mix_key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    filled = Window.orderBy(F.col("source_size") / F.col("weight"), "mix_key")
    earlier = F.coalesce(F.sum("source_size").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - most * earlier) / rest
    full = most * F.col("source_size") <= F.col("level") * F.col("weight")
    common = F.max(F.when(~full, F.col("level"))).over(everything)
    return sources.withColumn("weight", weight).withColumn("level", level).select(
        "mix_key", "docs", "source_size",
        F.when(full, (most * F.col("source_size")).cast("double")).otherwise(common * F.col("weight")).alias("target"))


def _rate(most: int) -> Column:
    return F.when(F.col("tilt").isNull(), F.lit(0.0)).otherwise(F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size") / F.col("mean"))))


def balanced_rates(sized: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """targets plus mean and tilt: a document's rate is exp(tilt * size / mean), at most `most`.

    A source that wants nothing has no tilt and rates of 0. One that wants all
    it can give has an endless tilt. All others take their target to a part in
    ten million.
    """
    classes = saved(sized.groupBy("mix_key", "size").agg(F.count(F.lit(1)).alias("n")), "mix-sizes")
    full, none = F.col("target") >= most * F.col("source_size"), F.col("target") <= 0
    at = saved(targets.select(
        "*", F.greatest(F.col("source_size") / F.col("docs"), F.lit(1e-9)).alias("mean"),
        F.when(none, None).when(full, math.inf).otherwise(0.0).alias("tilt"), (~none & ~full).alias("open"),
        *[F.lit(None).cast("double").alias(c) for c in ("low", "high")]), "mix-rates")
    while not at.filter("open").isEmpty():
        rate, x = _rate(most), F.col("size") / F.col("mean")
        sums = at.filter("open").join(classes, "mix_key").groupBy("mix_key").agg(
            F.sum(F.col("n") * rate * x).alias("taken"), F.sum(F.when(rate < most, F.col("n") * rate * x * x)).alias("bend"))
        missing = F.col("target") / F.col("mean") - F.col("taken")
        low, high = F.when(missing > 0, F.col("tilt")).otherwise(F.col("low")), F.when(missing < 0, F.col("tilt")).otherwise(F.col("high"))
        stepped = at.join(sums, "mix_key", "left").withColumns({
            "missing": missing, "low": low, "high": high, "newton": F.col("tilt") + F.try_divide(missing, "bend")})
        within = F.coalesce(F.col("newton") > F.col("low"), F.col("low").isNull()) & F.coalesce(F.col("newton") < F.col("high"), F.col("high").isNull())
        apart = (F.when(F.col("low").isNull(), 2 * F.col("tilt") - 1).when(F.col("high").isNull(), 2 * F.col("tilt") + 1)
                 .otherwise((F.col("low") + F.col("high")) / 2))
        now_open = F.col("open") & (F.abs("missing") * F.col("mean") > CLOSE * F.col("target"))
        tilt = F.when(now_open, F.when(within & F.col("newton").isNotNull(), F.col("newton")).otherwise(apart)).otherwise(F.col("tilt"))
        at = saved(stepped.select(*targets.columns, "mean", tilt.alias("tilt"), now_open.alias("open"), "low", "high"), "mix-rates")
    return at.drop("open", "low", "high")


def with_copies(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                most: int = MOST_COPIES) -> DataFrame:
    """documents (doc_id, source, size, ...) plus source_size, target and copies.

    A document of no words gets copies like any other; they add no words.
    """
    keyed = documents.withColumn("mix_key", _key(F.col("source")))
    wanted = saved(source_targets(keyed.select("mix_key", "size"), weights, share, most), "mix-targets")
    marked = keyed.join(balanced_rates(keyed.select("mix_key", "size"), wanted, most).drop("docs"), "mix_key")
    large = F.col("size") * LARGE > F.col("target")
    first = _large_copies(marked.filter(large), most)
    taken = first.groupBy("mix_key").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
    others = marked.filter(~large).drop("mean", "tilt")
    left = others.groupBy("mix_key").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("own"), F.first("target").alias("target"))
    targets = saved(left.join(taken, "mix_key", "left").select(
        "mix_key", "docs", F.col("own").alias("source_size"),
        F.greatest(F.lit(0.0), F.least(F.col("own") * float(most), F.col("target") - F.coalesce("taken", F.lit(0)))).alias("target")), "mix-targets")
    columns = [*documents.columns, "source_size", "target", "copies"]
    return first.select(columns).unionByName(_balanced_copies(others, targets, most).select(columns))


def _large_copies(documents: DataFrame, most: int) -> DataFrame:
    """Copies for large documents by their balanced rates, the largest first. A source has at most a few dozen per copy taken."""
    rate = F.round(_rate(most) * UNIT).cast("long")
    order = Window.partitionBy("mix_key").orderBy(F.desc("size"), "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passed = lambda total: F.floor((total + UNIT // 2) / UNIT)
    return documents.withColumn("rate", rate).withColumn("upto", F.sum("rate").over(order)).withColumn(
        "copies", (passed(F.col("upto")) - passed(F.col("upto") - F.col("rate"))).cast("int"))


def _balanced_copies(documents: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Copies by balanced rates, for targets of these documents alone."""
    keyed = documents.withColumnsRenamed({"source_size": "whole_size", "target": "whole_target"})
    rates = balanced_rates(documents.select("mix_key", "size"), targets, most)
    cell = ["mix_key", "size_step", "slice"]
    rated = keyed.join(rates, "mix_key").withColumns({
        "rate": F.round(_rate(most) * UNIT).cast("long"),
        "size_step": F.floor(F.log1p("size") * 20),
        "slice": F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))})
    before = F.sum("total").over(Window.partitionBy("mix_key").orderBy("size_step", "slice")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("total")
    cells = rated.groupBy(*cell).agg(F.sum("rate").alias("total")).select(*cell, before.alias("before"))
    upto = F.sum("rate").over(Window.partitionBy(*cell).orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = rated.join(cells, cell).withColumn("upto", F.col("before") + upto)

    def copies(start: Column | int) -> Column:
        total = F.col("upto") + start
        return (F.floor(total / UNIT) - F.floor((total - F.col("rate")) / UNIT)).cast("int")

    starts = [k * UNIT // STARTS for k in range(STARTS)]
    tried = summed.groupBy("mix_key").agg(F.first("target").alias("target"), *[
        F.sum(copies(k) * F.col("size")).alias(f"taken{k}") for k in starts])
    best = tried.select("mix_key", F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken{k}") - F.col("target")).alias("gap"), F.lit(k).alias("start")) for k in starts]))["start"].alias("start"))
    return (summed.join(saved(best, "mix-starts"), "mix_key").withColumn("copies", copies(F.col("start")))
            .drop("source_size", "target").withColumnsRenamed({"whole_size": "source_size", "whole_target": "target"}))


def mixed(documents: DataFrame, **how) -> DataFrame:
    """The mix itself: the rows of documents, each as many times as it has copies."""
    sized = saved(documents.withColumn("mix_size", n_words(F.col("text"))), "mix-documents")
    plan = with_copies(sized.select(F.struct(*documents.columns).alias("row"), "doc_id", "source", F.col("mix_size").alias("size")), **how)
    return plan.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark, tables_dir: str) -> DataFrame:
    """What the mix takes of every document, sources weighing 3, 1 and 2 in turn."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = saved(documents.select("doc_id", "source", n_words(F.col("text")).alias("size")), "mix-words")
    return with_copies(sized).select("doc_id", "size", "source_size", "target",
                                     (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")
