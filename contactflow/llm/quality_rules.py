"""Quality rules: fixed limits on counts, then a calibrated n-gram classifier.

A document is rejected when it is too short or repeats itself, or when the
classifier finds it unlikely to be good text. The classifier is a logistic
regression over hashed word and character n-grams. It is fitted on a bounded
sample of rows with a quality label and its scores are made probabilities on
labelled rows it was not fitted on. Every document is counted and scored
whole, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.arrays import Texts, chunks
from contactflow.llm.statistics import counts

BUCKETS = 1 << 18
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_PROBABILITY = 0.2
MAX_LABELLED = 2000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def ngram_features(texts: Texts, buckets: int = BUCKETS) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram, where each text's n-grams begin and end and the bucket of every one.

    The kinds are words, word pairs, and runs of 2 and of 4 bytes. Runs that
    reach over the end of a text fall between its end and the next beginning.
    """
    shift = 64 - (buckets.bit_length() - 1)
    words, first = texts.words(), texts.first
    found = [(first[:-1], first[1:], words)]
    pairs = words[:-1] * np.uint64(3) + words[1:] if len(words) else words
    found.append((first[:-1], np.maximum(first[1:] - 1, first[:-1]), pairs * np.uint64(0x9E3779B97F4A7C15)))
    found = [(lo, hi, (gram >> np.uint64(shift)).astype(np.int32)) for lo, hi, gram in found]
    data, bounds = texts.data.astype(np.uint32), texts.bounds
    two = data[:-1] | data[1:] << np.uint32(8)
    four = two[:-2] | two[2:] << np.uint32(16)
    for n, gram in ((2, two), (4, four)):
        bucket = gram * np.uint32(0x9E3779B1) >> np.uint32(shift - 32)
        found.append((bounds[:-1], np.maximum(bounds[1:] - n + 1, bounds[:-1]), bucket.astype(np.int32)))
    return found


@dataclass(frozen=True)
class NgramModel:
    """Weights per n-gram bucket, an intercept, and the slope and offset that calibrate the score."""

    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, texts: Texts) -> np.ndarray:
        """The probability that each text is good."""
        total = np.full(len(texts), self.intercept)
        for lo, hi, bucket in ngram_features(texts, len(self.weights)):
            some = np.flatnonzero(hi > lo)
            if len(some):
                value = np.append(self.weights[bucket], np.float32(0))
                edges = np.column_stack([lo[some], hi[some]]).ravel()
                total[some] += np.add.reduceat(value, edges, dtype=np.float64)[::2] / (hi - lo)[some]
        return 1 / (1 + np.exp(-np.clip(self.slope * total + self.offset, -30, 30)))


def _rows(texts: Texts, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram shares of each text as sparse (row, bucket, value) triples."""
    found = []
    for lo, hi, bucket in ngram_features(texts, buckets):
        for row in np.flatnonzero(hi > lo):
            cell, count = np.unique(bucket[lo[row] : hi[row]], return_counts=True)
            found.append((np.full(len(cell), row), cell, count / (hi[row] - lo[row])))
    found = found or [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def fit_ngram_model(labelled: pa.Table, buckets: int = BUCKETS, steps: int = 40, decay: float = 1e-6) -> NgramModel | None:
    """Fit on columns text and good (0 or 1); None unless both labels occur.

    Three rows in four fit the weights, the fourth sets slope and offset.
    """
    good = labelled.column("good").to_numpy().astype(float)
    if len(good) < 8 or good.min() == good.max():
        return None
    parts, seen = [], 0
    for batch in chunks(labelled.combine_chunks().to_batches()):
        row, bucket, value = _rows(Texts.of(batch.column("text")), buckets)
        parts.append((row + seen, bucket.astype(np.int32), value.astype(np.float32)))
        seen += len(batch)
    row, bucket, value = (np.concatenate(x) for x in zip(*parts, strict=True))
    fit = np.arange(len(good)) % 4 != 3
    mine = fit[row]
    r, b, v = row[mine], bucket[mine], value[mine]
    weights, momentum, scale = np.zeros(buckets), np.zeros(buckets), np.zeros(buckets)
    intercept = float(np.log(good.mean() / (1 - good.mean())))
    balance = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean())) * fit
    for step in range(1, steps + 1):
        score = np.bincount(r, weights[b] * v, len(good)) + intercept
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - good) * balance / fit.sum()
        slope = np.bincount(b, error[r] * v, buckets) + decay * weights
        momentum = 0.9 * momentum + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        weights -= 0.5 * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        intercept -= 0.5 * error.sum()
    score = np.bincount(row, weights[bucket] * value, len(good)) + intercept
    slope, offset = _calibrate(score[~fit], good[~fit])
    return NgramModel(weights.astype(np.float32), intercept, slope, offset)


def _calibrate(score: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that make scores log odds, by Newton steps on a lightly smoothed likelihood."""
    wanted = np.where(good == 1, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    x = np.column_stack([score / max(np.abs(score).max(), 1e-9), np.ones(len(score))])
    at = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (wanted - p) - 1e-4 * at)
        at = at + step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    return float(at[0] / max(np.abs(score).max(), 1e-9)), float(at[1])


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> pa.Table:
    """At most `most` labelled documents, the same ones on every run, with columns text and good."""
    chosen = (labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
              .groupBy("doc_id").agg(F.max("quality").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.select("doc_id", "text", F.col("good").cast("double").alias("good")).toArrow().sort_by("doc_id")


def _verdicts(column: pa.Array, model: NgramModel | None, min_probability: float) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray | None, np.ndarray]:
    """For each text its counts, whether it fails the base rules, how likely it is good, and whether it is kept."""
    texts = Texts.of(column)
    found = counts(texts)
    failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])
    likely = model.probability(texts) if model else None
    return found, failed, likely, ~failed & (likely >= min_probability) if model else ~failed


def passing(documents: DataFrame, model: NgramModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The documents that `judge` keeps, with their own columns only, whatever these are called."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield batch.filter(pa.array(_verdicts(batch.column("text"), model, min_probability)[3]))

    return documents.mapInArrow(keep, documents.schema)


def judge(documents: DataFrame, model: NgramModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """documents plus its counts, base_failed, probability and kept.

    A null text counts as empty and fails. Without a model the base rules
    alone decide and probability is null. Columns of documents that bear a
    name of the result give way to it.
    """
    added = [*COUNTS, "base_failed", "probability", "kept"]
    source = documents.drop(*added)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found, failed, likely, kept = _verdicts(batch.column("text"), model, min_probability)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(found[c], pa.int64()) for c in COUNTS), pa.array(failed),
                 pa.array(likely, pa.float64()) if model else pa.nulls(len(batch), pa.float64()), pa.array(kept)],
                names=[*batch.schema.names, *added])

    schema = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, probability double, kept boolean"
    return source.mapInArrow(score, _with(source, schema))


def _with(source: DataFrame, columns: str):
    from pyspark.sql.types import StructType

    return StructType([*source.schema.fields, *StructType.fromDDL(columns).fields])


def quality_rules(spark, tables_dir: str) -> DataFrame:
    """Counts and verdict per document, by limits and by a classifier fitted on the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit_ngram_model(labelled_sample(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return judge(documents, model).drop("text")
