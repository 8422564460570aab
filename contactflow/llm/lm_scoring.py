"""Cross-entropy difference: how much better a target model predicts a text than a background model.

Two n-gram models share one vocabulary, the bytes of lower-cased text. One is
counted over the target documents, the other over all documents. Each text's
loss per token is computed under both, and their difference is its score:
below 0, the text is more like the target than like the rest.

The models are one table keyed by n-gram, with exact counts; it grows with the
corpus and is never held whole in one place. Documents are scored in parts of
bounded size: a part's distinct n-grams are joined to the table, and the part
meets only the counts that it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.arrays import chunks, text_bytes
from contactflow.llm.scratch import saved

ORDERS = 4
PART_BYTES = 8_000_000
TRUST = 8.0


def ngrams(data: np.ndarray, n: int) -> np.ndarray:
    """The n bytes from each place on as one number."""
    size = max(len(data) - n + 1, 0)
    out = data[:size].astype(np.uint32)
    for k in range(1, n):
        out |= data[k : k + size].astype(np.uint32) << np.uint32(8 * k)
    return out


def ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams within texts, in order, and how often each occurs.

    An n-gram's key is its number plus n << 32. Key 0, the empty n-gram, counts all bytes.
    """
    data, bounds = text_bytes(texts, lower=True)
    keys, counts = [np.zeros(1, np.int64)], [np.full(1, len(data), np.int64)]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    whole = np.ones(len(data), bool)
    for n in range(1, ORDERS + 1):
        if n > 1:
            whole = whole[:-1] & ~cut[n - 1 : len(data)]
        met = ngrams(data, n)[whole]
        met.sort()
        first = np.flatnonzero(np.append(True, met[1:] != met[:-1])[: len(met)])
        keys.append(met[first].astype(np.int64) + (n << 32))
        counts.append(np.diff(np.append(first, len(met))))
    return np.concatenate(keys), np.concatenate(counts)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of batches in tables with about PART_BYTES of text each."""
    held, size = [], 0
    for batch in chunks(batches, most=PART_BYTES // 4):
        held.append(batch)
        size += pa.compute.sum(pa.compute.binary_length(batch.column("text"))).as_py() or 0
        if size >= PART_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def count_tables(documents: DataFrame) -> DataFrame:
    """(ngram, n, n_target): n-gram counts over rows (text, target), in all rows and in those with target true."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            for is_target in (False, True):
                key, n = ngram_counts(part.filter(pa.compute.equal(part["target"], is_target))["text"].combine_chunks())
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n), pa.array(n * is_target)], names=["ngram", "n", "n_target"])

    return (documents.select("text", "target").mapInArrow(counted, "ngram long, n long, n_target long")
            .groupBy("ngram").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")))


class Counts:
    """The counts of some n-grams, ready to be looked up: one row per model."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], np.append(counts[:, order], np.zeros((len(counts), 1)), axis=1).astype(np.float32)
        self.shift = np.uint64(64 - (8 * len(keys)).bit_length())
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The counts of keys, 0 for unknown ones. Keys that share a slot with another are searched for."""
        at = self.slots.take(self._slot(keys))
        other = np.flatnonzero(self.keys.take(at) != keys)
        found = np.minimum(np.searchsorted(self.keys, keys[other]), len(self.keys) - 1)
        at[other] = np.where(self.keys[found] == keys[other], found, len(self.keys))
        return np.stack([times.take(at) for times in self.counts])


def losses(data: np.ndarray, counts: Counts) -> np.ndarray:
    """The loss in nats of each byte from the ORDERS-th on, given the bytes before it; a row per model.

    Each order's estimate is drawn towards the next lower order's, the more so
    the less its context was seen; the lowest is drawn towards even chances.
    """
    size = max(len(data) - ORDERS + 1, 0)
    context = counts.of(np.zeros(1, np.int64))
    p = np.float32(1 / 256)
    for n in range(1, ORDERS + 1):
        seen = counts.of(ngrams(data, n).astype(np.int64) + (n << 32))
        here = slice(ORDERS - n, ORDERS - n + size)
        p = (seen[:, here] + np.float32(TRUST) * p) / ((context[:, here] if n > 1 else context) + np.float32(TRUST))
        context = seen
    return -np.log(p)


def loss_differences(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, target_loss, background_loss, score) per document, losses per token.

    Texts under ORDERS bytes, and null ones, have no tokens to score and null losses.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "doc_id", "text", "ngram"]
        for number, part in enumerate(parts(batches), TaskContext.get().partitionId() << 32):
            for batch in part.to_batches():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), number)), batch.column("doc_id"), batch.column("text"),
                                                  pa.nulls(len(batch), pa.int64())], names=names)
            key, _ = ngram_counts(part["text"].combine_chunks())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), number)), pa.nulls(len(key), pa.int64()),
                                              pa.nulls(len(key), pa.string()), pa.array(key)], names=names)

    def scored(part: pa.Table, model: pa.Table) -> pa.Table:
        known = Counts(model["ngram"].to_numpy(), np.stack([model[c].to_numpy() for c in ("n_target", "n")]))
        out = []
        for batch in chunks(part.to_batches()):
            data, bounds = text_bytes(batch.column("text"), lower=True)
            n = np.maximum(np.diff(bounds) - ORDERS + 1, 0)
            some = np.flatnonzero(n)
            mean = np.full((2, len(n)), np.nan)
            if len(some):
                edges = np.column_stack([bounds[some], bounds[some] + n[some]]).ravel()
                loss = np.pad(losses(data, known), ((0, 0), (0, 1)))
                mean[:, some] = np.add.reduceat(loss, edges, axis=1, dtype=np.float64)[:, ::2] / n[some]
            out.append(pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), *(pa.array(x, mask=n == 0) for x in (*mean, mean[0] - mean[1]))],
                names=["doc_id", "n_tokens", "target_loss", "background_loss", "score"]))
        return pa.Table.from_batches(out)

    rows = saved(documents.select("doc_id", "text").mapInArrow(dealt, "part long, doc_id long, text string, ngram long"), "scoring-parts")
    # The model grows with the documents, so it is never broadcast.
    needed = (rows.filter("ngram IS NOT NULL").select(F.col("part").alias("of_part"), "ngram")
              .join(counts.hint("merge"), "ngram", "left").fillna(0, ["n", "n_target"]))
    texts = rows.filter("ngram IS NULL").select("part", "doc_id", "text")
    return texts.groupBy("part").cogroup(needed.groupBy("of_part")).applyInArrow(
        scored, "doc_id long, n_tokens long, target_loss double, background_loss double, score double")


def closeness_to_good_text(spark, tables_dir: str) -> DataFrame:
    """Every document's cross-entropy difference; the target is the documents labelled as good."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").filter("quality = 1").select("doc_id", F.lit(True).alias("is_good")).distinct()
    # Labels grow with the documents, so they are never broadcast.
    marked = documents.join(good.hint("merge"), "doc_id", "left").select("text", F.coalesce("is_good", F.lit(False)).alias("target"))
    return loss_differences(documents, count_tables(marked))
