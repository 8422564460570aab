"""Toxicity scores from a subsequence string kernel: insults count also when gapped, inflected or padded with other characters.

The kernel compares two words by the runs of four characters that they
share in order, within SPAN places; gaps cost. A support vector machine in the
space of a few landmark words (Nystroem's method) learns which words mark
toxic texts. Every kernel value is a sum over shared subsequences, so the
landmarks and their weights fold into one weight per subsequence, and a text
is scored in a few passes over its bytes, whole and whatever its length. A
logistic curve over a text's worst words gives its probability.

Odd input: null and empty texts have no words and get the probability that
this implies; repeated rows get equal scores; extra columns are ignored; an
empty table gives no rows; without labels of both kinds all score 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.arrays import LOWER, Texts, chunks, text_bytes

SPAN = 6
GAP = 0.6  # what each character left out multiplies a run's value by
LANDMARKS = 256
WORST = 4  # words that decide about a text
CAUTION = 3.0  # how much commoner a word must be in toxic texts to speak against one
MAX_LABELLED = 20_000  # labelled texts of each kind that the model is fitted on
MAX_WORDS = 12_000  # words that lean most to toxic texts, and as many of the others
MAX_WORD_BYTES = 40  # longer words are scored, but not learned from
THRESHOLD = 0.5

_STEPS = list(combinations(range(1, SPAN), 3))
_LETTER = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def plain(texts: pa.Array) -> Texts:
    """Texts with A-Z in lower case, the marks around words gone, and letters set one by one (a b c, a.b.c) joined."""
    data, bounds = text_bytes(texts)
    if len(data):
        letter = np.zeros(len(data) + 2, bool)
        letter[1:-1] = _LETTER[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        before, after = letter[:-2] & ~edge[:-1], letter[2:] & ~edge[1:]
        inside = letter[1:-1]
        alone = np.zeros(len(data) + 2, bool)
        alone[1:-1] = inside & ~before & ~after
        joins = ~inside & alone[:-2] & alone[2:] & ~edge[:-1] & ~edge[1:]
        data = np.where(inside, LOWER[data], np.where(before & after & (data > 32), data, 32)).astype(np.uint8)[~joins]
        bounds = bounds - np.append(0, np.cumsum(joins))[bounds]
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)]
    return Texts.of(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))


def subsequences(texts: Texts, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, subsequence, value) of all subsequences within words, whose ends count as characters.

    With `wanted`, a table of flags, only those whose place in it is flagged.
    """
    size = texts.end - texts.start
    at = np.cumsum(size + 1) - size  # one space before each word, one after the last
    data = np.full(int(size.sum()) + len(size) + SPAN + 1, 32, np.uint32)
    source = np.arange(size.sum()) + np.repeat(texts.start - np.cumsum(size) + size, size)
    place = np.arange(size.sum()) + np.repeat(at - np.cumsum(size) + size, size)
    data[place] = texts.data[source]
    total = int(size.sum()) + len(size)
    room = np.zeros(total, np.int8)  # how far a subsequence that begins here may reach
    room[place] = np.minimum(np.repeat(at + size, size) - place, SPAN)
    room[at - 1] = np.minimum(size + 1, SPAN)
    word = np.repeat(np.arange(len(size)), size + 1)
    first = {step: data[:total] | data[step : total + step] << np.uint32(8) for step in range(1, SPAN - 2)}
    last = {step: data[: len(data) - step] << np.uint32(16) | data[step:] << np.uint32(24) for step in range(1, SPAN - 2)}
    found = []
    for one, two, three in _STEPS:
        key = first[one] | last[three - two][two : total + two]
        ok = np.flatnonzero(room >= three if wanted is None else wanted[slot(key)] & (room >= three))
        found.append((word[ok], key[ok], np.full(len(ok), GAP ** (three - 3))))
    owner, key, value = (np.concatenate(x) for x in zip(*found, strict=True))
    reach = np.array([s[-1] for s in _STEPS])
    power = GAP ** (2.0 * (reach - 3))
    sizes = np.arange(int(size.max(initial=0)) + 1)
    norm = np.sqrt((np.maximum(sizes[:, None] + 2 - reach, 0) * power).sum(axis=1) + 1e-9)
    return owner, key, value / norm[size[owner]]


def slot(key: np.ndarray) -> np.ndarray:
    """A subsequence's place in a table of 2^20."""
    return key * np.uint32(0x9E3779B1) >> np.uint32(12)


@dataclass(frozen=True)
class KernelMachine:
    """The folded machine (a weight per subsequence, and a constant) and the logistic curve over a text's worst words."""

    keys: np.ndarray
    weights: np.ndarray
    constant: float
    floor: float
    curve: np.ndarray

    def words(self, texts: Texts) -> np.ndarray:
        """How strongly each word speaks for toxicity; above 0 it does."""
        flags = np.zeros(1 << 20, bool)
        flags[slot(self.keys)] = True
        owner, key, value = subsequences(texts, flags)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return self.constant + np.bincount(owner, value * self.weights[at] * (self.keys[at] == key), len(texts.start))

    def worst(self, texts: Texts) -> np.ndarray:
        """Per text its WORST highest different words above the floor, the logarithm of its size in words, and 1."""
        score = self.words(texts) - self.floor
        some = np.flatnonzero(score > 0)
        row, word, score = texts.word_rows()[some], texts.words()[some], score[some]
        order = np.lexsort((word, -score, row))
        row, word, score = row[order], word[order], score[order]
        new = np.append(True, (row[1:] != row[:-1]) | (word[1:] != word[:-1]))[: len(row)]
        row, score = row[new], score[new]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        out = np.zeros((len(texts), WORST + 2))
        out[row[rank < WORST], rank[rank < WORST]] = score[rank < WORST]
        out[:, WORST] = np.log1p(texts.word_counts())
        out[:, WORST + 1] = 1
        return out

    def probability(self, texts: Texts) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.worst(texts) @ self.curve, -30, 30)))


def word_counts(labelled: DataFrame) -> DataFrame:
    """(word, bad, good): how many toxic and other texts of labelled (text, toxic) hold each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = plain(batch.column("text"))
            words = texts.words()
            _, once = np.unique(np.column_stack([texts.word_rows().astype(np.uint64), words]), axis=0, return_index=True)
            once = once[(texts.end - texts.start)[once] <= MAX_WORD_BYTES]
            bad = batch.column("toxic").to_numpy(zero_copy_only=False)[texts.word_rows()[once]] == 1
            _, first, place = np.unique(words[once], return_index=True, return_inverse=True)
            spans = zip(texts.start[once][first].tolist(), texts.end[once][first].tolist(), strict=True)
            raw = texts.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([raw[lo:hi] for lo, hi in spans], pa.binary()), pa.array(np.bincount(place[bad], minlength=len(first))),
                 pa.array(np.bincount(place[~bad], minlength=len(first)))], names=["word", "bad", "good"])

    return (labelled.select("text", "toxic").mapInArrow(count, "word binary, bad long, good long")
            .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))


def teaching_words(counts: DataFrame, bad: int, good: int) -> pa.Table:
    """At most 2 * MAX_WORDS words (word, bad, good, lean, times), those that lean most to toxic texts first.

    The other words are a sample by hash; `times` says how many words each stands for.
    """
    lean = (F.col("bad") / bad) * F.log((F.col("bad") + 0.5) / (bad + 1) * (good + 1) / (F.col("good") + 0.5))
    counts = counts.withColumn("lean", lean)
    top = counts.orderBy(F.desc("lean"), "word").limit(MAX_WORDS).toArrow()
    last = top["lean"][-1].as_py() if len(top) else 0.0
    rest = counts.filter((F.col("lean") < last) & (F.col("bad") + F.col("good") > 0))
    n = rest.count()
    others = rest.orderBy(F.xxhash64("word"), "word").limit(MAX_WORDS).toArrow()
    times = np.append(np.ones(len(top)), np.full(len(others), n / max(len(others), 1)))
    return pa.concat_tables([top, others]).append_column("times", pa.array(times))


def landmarks(owner: np.ndarray, key: np.ndarray, value: np.ndarray, lean: np.ndarray, most: int) -> list[int]:
    """Landmarks among the words: greedily those that lean to toxic texts and are unlike the ones before."""
    size, n = int(key.max(initial=0)) + 1, len(lean)
    left = np.bincount(owner, value**2, n)
    worth = np.sqrt(np.maximum(lean, max(np.median(lean), 0)) + 1e-9)
    basis, found = np.zeros((n, most)), []
    for k in range(min(most, n)):
        one = int(np.argmax(left * worth))
        if left[one] < 1e-3:
            break
        mine = owner == one
        vector = np.bincount(key[mine], value[mine], size)
        likeness = np.bincount(owner, value * vector[key], n)
        column = likeness - basis[:, :k] @ basis[one, :k]
        basis[:, k] = column / np.sqrt(max(column[one], 1e-6))
        left = np.maximum(left - basis[:, k] ** 2, 0)
        left[one] = 0
        found.append(one)
    return found


def fit_words(words: pa.Table, bad: int, good: int) -> KernelMachine:
    """The machine without its curve: squared hinge loss over words, weighed by how many toxic and other texts hold them."""
    texts = Texts.of(pa.Array.from_buffers(pa.large_string(), len(words),
                                           words["word"].combine_chunks().cast(pa.large_binary()).buffers()))
    owner, key, value = subsequences(texts)
    keys, key = np.unique(key, return_inverse=True)
    lean, n = words["lean"].to_numpy(), len(words)
    # Landmarks come from the words that lean most and from some of the others.
    near = np.append(np.arange(min(4 * LANDMARKS, n)), np.arange(max(n - LANDMARKS, 4 * LANDMARKS), n))
    at = np.full(n, -1)
    at[near] = np.arange(len(near))
    mine = at[owner] >= 0
    chosen = near[landmarks(at[owner[mine]], key[mine], value[mine], lean[near], LANDMARKS)]
    # Only subsequences of landmarks count, so all others can go.
    line = np.full(n, -1)
    line[chosen] = np.arange(len(chosen))
    used, place = np.unique(key[line[owner] >= 0]), np.full(len(keys), -1)
    place[used] = np.arange(len(used))
    kept = place[key] >= 0
    owner, key, value, keys = owner[kept], place[key[kept]], value[kept], keys[used]
    grid = np.zeros((len(chosen), len(keys)))
    mine = line[owner] >= 0
    np.add.at(grid, (line[owner[mine]], key[mine]), value[mine])
    likeness = np.column_stack([np.bincount(owner, value * vector[key], n) for vector in grid])
    scale, turn = np.linalg.eigh(grid @ grid.T + 1e-6 * np.eye(len(grid)))
    root = turn / np.sqrt(scale) @ turn.T
    x = np.column_stack([likeness @ root, np.ones(n)])
    times = words["times"].to_numpy()
    pull, push = words["bad"].to_numpy() / bad * times, CAUTION * words["good"].to_numpy() / good * times
    decay = np.append(np.full(len(grid), 1e-5), 1e-9) * (pull.sum() + push.sum())
    at = np.zeros(len(grid) + 1)
    for _ in range(30):
        score = x @ at
        slope = x.T @ (np.maximum(0, 1 + score) * push - np.maximum(0, 1 - score) * pull) + decay * at
        bend = (x * (pull * (score < 1) + push * (score > -1))[:, None]).T @ x + np.diag(decay)
        step = np.linalg.solve(bend, slope)
        at -= step
        if np.abs(step).max() < 1e-6:
            break
    weights = (root @ at[:-1]) @ grid
    some = np.flatnonzero(weights)
    floor = float(np.quantile(x @ at, 0.9))
    return KernelMachine(keys[some], weights[some], float(at[-1]), floor, np.zeros(WORST + 2))


def fit_curve(x: np.ndarray, toxic: np.ndarray, decay: float = 0.02) -> np.ndarray:
    """Logistic regression by Newton steps; the constant is free."""
    ridge = np.append(np.full(x.shape[1] - 1, decay), 1e-6)
    at = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (toxic - p) - ridge * at)
        at += step * min(1, 3 / max(np.abs(step).max(), 1e-9))
    return at


def fit(labelled: DataFrame) -> KernelMachine | None:
    """Fit on labelled (text, toxic, calibrates); None unless both labels occur on either side.

    Rows with calibrates set shape only the curve.
    """
    sizes = {(r["calibrates"], r["toxic"]): r["count"] for r in labelled.groupBy("calibrates", "toxic").count().collect()}
    if len(sizes) < 4:
        return None
    bad, good = sizes[False, 1], sizes[False, 0]
    machine = fit_words(teaching_words(word_counts(labelled.filter("NOT calibrates")), bad, good), bad, good)
    names = [f"x{i}" for i in range(WORST + 2)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = machine.worst(plain(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), batch.column("toxic").cast(pa.float64())], names=[*names, "toxic"])

    rows = (labelled.filter("calibrates").select("text", "toxic")
            .mapInArrow(describe, ", ".join(f"{n} double" for n in [*names, "toxic"])).toArrow())
    curve = fit_curve(np.column_stack([rows[n].to_numpy() for n in names]), rows["toxic"].to_numpy())
    return KernelMachine(**{**vars(machine), "curve": curve})


def scored(documents: DataFrame, machine: KernelMachine | None) -> DataFrame:
    """(doc_id, score): the probability that each whole text is toxic."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = machine.probability(plain(batch.column("text"))) if machine else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """(text, toxic, calibrates) of at most `most` toxic and `most` other labelled documents that aren't held out.

    A document is held out when the checksum of its id is divisible by 5; a
    quarter of the others calibrate.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    known = (labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").filter(fold != 0)
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.filter("toxic = 1").orderBy(*by_hash).limit(most).unionAll(known.filter("toxic = 0").orderBy(*by_hash).limit(most))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", (fold == 1).alias("calibrates"))


def toxicity_scores(spark, tables_dir: str) -> DataFrame:
    """Per document the probability of being toxic, learned from four fifths of the labelled ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    machine = fit(labelled_texts(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return scored(documents, machine).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
