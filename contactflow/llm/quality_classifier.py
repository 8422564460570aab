"""Quality scores from the form of a text: random Fourier features, ridge regression, isotonic calibration.

Each text is described once by a few statistics. Random cosine features of
these approximate a Gaussian kernel. The normal equations of a ridge
regression are summed within partitions, then over them; a monotone curve
fitted to other labelled rows turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.arrays import Texts, chunks
from contactflow.llm.scratch import saved
from contactflow.llm.statistics import FORM_FEATURES, form

FEATURES = 192
RIDGE = 1e-4
WIDTH = 4.0
CURVE_BINS = 500
THRESHOLD = 0.3


def described(documents: DataFrame) -> DataFrame:
    """(doc_id, form): the form features of every whole text, a null text as an empty one."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = form(Texts.of(batch.column("text")))
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "form"])

    return documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, form array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class KernelModel:
    """Scaling of the statistics, the random waves, their weights, and the calibration curve."""

    center: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_values: np.ndarray

    def features(self, found: np.ndarray) -> np.ndarray:
        """The random cosine features of each row, and a constant."""
        x = np.clip((found - self.center) / self.scale, -8, 8)
        return np.column_stack([np.cos(x @ self.waves + self.phases) * np.sqrt(2 / len(self.phases)), np.ones(len(x))])

    def raw(self, found: np.ndarray) -> np.ndarray:
        """The ridge regression's score."""
        return self.features(found) @ self.weights

    def score(self, found: np.ndarray) -> np.ndarray:
        """The probability that each row is good."""
        return np.interp(self.raw(found), self.curve_scores, self.curve_values)


def _normal_equations(rows: DataFrame, model: KernelModel) -> np.ndarray:
    """The sums of z z' and z y over rows (form, good), for z their features: one matrix, summed in parallel."""
    size = len(model.phases) + 1

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = model.features(_matrix(batch.column("form")))
            total += z.T @ np.column_stack([z, batch.column("good").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], names=["line", "sums"])

    parts = rows.mapInArrow(summed, "line int, sums array<double>")
    cells = parts.select("line", F.posexplode("sums").alias("cell", "value")).groupBy("line", "cell").agg(F.sum("value").alias("value"))
    found = cells.toArrow()
    out = np.zeros((size, size + 1))
    out[found["line"].to_numpy(), found["cell"].to_numpy()] = found["value"].to_numpy()
    return out


def rising_curve(score: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest never-falling curve through weighted points, by pooling neighbours that fall.

    Each point is first drawn to the middle by one more row, half of it good, so that few rows never give certainty.
    """
    blocks: list[list[float]] = []
    for s, g, w in sorted(zip(score, good, weight, strict=True)):
        blocks.append([s, s, g * w + 0.5, w + 1])
        while len(blocks) > 1 and blocks[-2][2] / blocks[-2][3] >= blocks[-1][2] / blocks[-1][3]:
            _, hi, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0], hi, blocks[-1][2] + total, blocks[-1][3] + n]
    x = np.array([[b[0], b[1]] for b in blocks]).ravel()
    return x, np.repeat([b[2] / b[3] for b in blocks], 2)


def fit_kernel_model(rows: DataFrame, seed: int = 7) -> KernelModel | None:
    """Fit on (form, good, calibrates); None unless rows to fit on have both labels.

    Rows with calibrates set shape only the calibration curve.
    """
    n = len(FORM_FEATURES)
    known = rows.filter("NOT calibrates")
    stats = known.agg(F.count("good").alias("n"), F.min("good").alias("low"), F.max("good").alias("high"),
                      *[F.avg(F.col("form")[i]).alias(f"mean{i}") for i in range(n)],
                      *[F.stddev_pop(F.col("form")[i]).alias(f"dev{i}") for i in range(n)]).first()
    if not stats["n"] or stats["low"] == stats["high"]:
        return None
    random = np.random.default_rng(seed)
    model = KernelModel(
        np.array([stats[f"mean{i}"] for i in range(n)]), np.array([stats[f"dev{i}"] + 1e-3 for i in range(n)]),
        random.normal(size=(n, FEATURES)) / WIDTH, random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1),
        np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    sums = _normal_equations(known, model)
    weights = np.linalg.solve(sums[:, :-1] + RIDGE * stats["n"] * np.eye(len(sums)), sums[:, -1])
    model = KernelModel(**{**vars(model), "weights": weights})

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(model.raw(_matrix(batch.column("form"))), -0.5, 1.5)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(raw * CURVE_BINS).astype(np.int32)), batch.column("good")],
                                             names=["bin", "good"])

    bins = (rows.filter("calibrates").mapInArrow(binned, "bin int, good double")
            .groupBy("bin").agg(F.avg("good").alias("good"), F.count("good").alias("n")).toArrow())
    if not len(bins):
        return model
    x, y = rising_curve(bins["bin"].to_numpy() / CURVE_BINS, bins["good"].to_numpy(), bins["n"].to_numpy())
    return KernelModel(**{**vars(model), "curve_scores": x, "curve_values": y})


def scored(forms: DataFrame, model: KernelModel | None) -> DataFrame:
    """forms without the form column, plus score; 0.5 for all without a model."""
    schema = forms.drop("form").withColumn("score", F.lit(0.5)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(_matrix(batch.column("form"))) if model and len(batch) else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in schema.names[:-1]] + [pa.array(found)], names=schema.names)

    return forms.mapInArrow(score, schema)


def quality_scores(spark, tables_dir: str) -> DataFrame:
    """Per document the probability of quality label 1, learned from four fifths of the labelled ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = (spark.read.parquet(f"{tables_dir}/labels.parquet").filter("doc_id IS NOT NULL AND quality IN (0, 1)")
              .groupBy("doc_id").agg(F.max("quality").cast("double").alias("good")))
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    forms = saved(described(documents), "text-forms")
    known = forms.join(labels, "doc_id").filter(fold != 0).select("form", "good", (fold == 1).alias("calibrates"))
    out = scored(forms, fit_kernel_model(known))
    return out.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score",
                      (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
