"""Ranked lexical search: the best documents for each query text, exactly, without scoring every document.

The index holds one row per block of documents: for each term the documents
that hold it and how often. It is built once and serves any queries. A block
is skipped, wholly or list by list, when even the highest impacts of its terms
can't lift a document among the best found so far. Terms that many queries
share get their pairwise intersections listed once per block, with the highest
joint impact. A frequent pair rarely peaks in one document, so its joint
maximum is a tighter limit than the sum of two maxima.

Odd input: a null text has no terms and is never found; documents without an
id are left out; repeated rows count as documents of their own; a query
without terms, or an empty table, gives no rows. Long texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.llm.arrays import LOWER, Texts, chunks, text_bytes
from contactflow.llm.scratch import saved

BEST = 10
BLOCK_BYTES = 1 << 21  # text per index row
QUERY_BYTES = 1 << 22  # query text handled at once; more queries take more passes over the index
PAIRED_TERMS = 32  # terms whose intersections are listed

# Letters A-Z and a-z, digits and everything beyond ASCII belong to terms; the rest separates them.
_IN_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_TERM_BYTES = np.where(_IN_TERM, LOWER, 32).astype(np.uint8)


def terms_of(texts: pa.Array) -> Texts:
    """The texts with their terms as words, A-Z in lower case."""
    data, bounds = text_bytes(texts)
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(_TERM_BYTES[data])]
    return Texts.of(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))


def build_index(documents: DataFrame) -> DataFrame:
    """One row per block of documents (doc_id, text): inverted lists of all terms as packed arrays.

    `terms` are sorted hashes; the list of term i ends at `ends[i]` in
    `places` (document in the block) and `counts` (occurrences in it).
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, most=BLOCK_BYTES):
            texts = terms_of(batch.column("text"))
            term, place = texts.words(), texts.word_rows().astype(np.int32)
            order = np.lexsort((place, term))
            term, place = term[order], place[order]
            at = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (place[1:] != place[:-1]))[: len(term)])
            counts = np.diff(np.append(at, len(term)))
            term, place = term[at], place[at]
            first = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
            length = texts.word_counts()
            packed = (batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64), length.astype(np.int64), term[first],
                      np.append(first[1:], len(term)).astype(np.int32)[: len(first)], place, counts.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array([(length > 0).sum()], pa.int64()), pa.array([length.sum()], pa.int64()),
                 *(pa.array([x.tobytes()], pa.binary()) for x in packed)],
                names=["n_docs", "n_terms", "docs", "lengths", "terms", "ends", "places", "counts"])

    return documents.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        build, "n_docs long, n_terms long, docs binary, lengths binary, terms binary, ends binary, places binary, counts binary")


@dataclass(frozen=True)
class Queries:
    """Queries of bounded total size: their ids, all their terms sorted, and each query's places among these."""

    ids: pa.Array
    terms: np.ndarray
    own: list[np.ndarray]

    @classmethod
    def of(cls, items: pa.Table) -> Queries:
        texts = terms_of(items.column("text").combine_chunks())
        terms, place = np.unique(texts.words(), return_inverse=True)
        own = [np.unique(place[lo:hi]) for lo, hi in zip(texts.first[:-1], texts.first[1:], strict=True)]
        return cls(items.column("item_id").combine_chunks(), terms, own)

    def shared(self) -> np.ndarray:
        """The terms that most queries have in common; none that only one query has."""
        users = np.bincount(np.concatenate([*self.own, np.zeros(0, np.int64)]).astype(np.int64), minlength=len(self.terms))
        top = np.argsort(-users, kind="stable")[:PAIRED_TERMS]
        return top[users[top] > 1]


def _lists_at(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted terms a block holds, and where their lists stand in it."""
    at = np.searchsorted(terms, wanted)
    held = np.flatnonzero(at < len(terms))
    held = held[terms[at[held]] == wanted[held]]
    return held, at[held]


def document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """For each term the number of documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for block, ends in zip(batch.column("terms"), batch.column("ends"), strict=True):
                held, at = _lists_at(np.frombuffer(block.as_py(), np.uint64), terms)
                total[held] += np.diff(np.frombuffer(ends.as_py(), np.int32), prepend=0)[at]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some])], names=["term", "n"])

    found = index.select("terms", "ends").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(terms), np.int64)
    out[found["term"].to_numpy()] = found["n"].to_numpy()
    return out


class Block:
    """The lists of one block for the terms of some queries: documents, impacts, and the limits that allow skipping."""

    def __init__(self, row: dict, queries: Queries, shared: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int):
        self.docs = np.frombuffer(row["docs"], np.int64)
        ends = np.frombuffer(row["ends"], np.int32).astype(np.int64)
        self.held, at = _lists_at(np.frombuffer(row["terms"], np.uint64), queries.terms)
        size = np.diff(ends, prepend=0)[at]
        self.end = np.cumsum(size)
        source = np.arange(self.end[-1] if len(size) else 0) + np.repeat(ends[at] - self.end, size)
        self.places = np.frombuffer(row["places"], np.int32)[source]
        tf = np.frombuffer(row["counts"], np.int32)[source].astype(np.int64)
        damping = 10 + 90 * np.frombuffer(row["lengths"], np.int64) * n_docs // max(n_terms, 1)
        self.impacts = np.repeat(weights[self.held], size) * (10**9 * tf // (1000 * tf + 8 * damping[self.places]))
        self.highest = np.maximum.reduceat(self.impacts, self.end - size) if len(size) else size
        self.list_of = np.full(len(queries.terms), -1)
        self.list_of[self.held] = np.arange(len(self.held))
        self.joint = self._joint_maxima(self.list_of[shared])

    def postings(self, one: int) -> slice:
        return slice(self.end[one - 1] if one else 0, self.end[one])

    def _joint_maxima(self, lists: np.ndarray) -> dict[tuple[int, int], int]:
        """For each pair of lists the most that both can add to one document."""
        lists = lists[lists >= 0]
        grid = np.zeros((len(lists), len(self.docs)), np.int64)
        for line, one in enumerate(lists):
            grid[line, self.places[self.postings(one)]] = self.impacts[self.postings(one)]
        out = {}
        for line, one in enumerate(lists):
            both = grid[:, grid[line] > 0]
            joint = np.where(both > 0, both + both[line], 0).max(axis=1, initial=0)
            limit = np.maximum(joint, np.maximum(self.highest[lists], self.highest[one]))
            out.update({(int(one), int(other)): int(most) for other, most in zip(lists, limit, strict=True)})
        return out

    def limits(self, lists: np.ndarray) -> list[int]:
        """For each k the most that the first k lists can add to one document, neighbours joined where that is less."""
        out, highest = [0], self.highest[lists].tolist()
        lists = lists.tolist()
        for k, most in enumerate(highest):
            limit = out[k] + most
            if k and (pair := self.joint.get((lists[k - 1], lists[k]))) is not None:
                limit = min(limit, out[k - 1] + pair)
            out.append(limit)
        return out

    def scores(self, terms: np.ndarray, least: int) -> np.ndarray | None:
        """Scores of the block's documents, exact wherever they reach `least`; None if none can."""
        lists = self.list_of[terms]
        lists = lists[lists >= 0]
        lists = lists[np.argsort(self.highest[lists], kind="stable")]
        limits = self.limits(lists)
        if limits[-1] < least:
            return None
        needed = int(np.searchsorted(limits, least)) - 1
        total = np.zeros(len(self.docs), np.int64)
        for k in range(len(lists) - 1, -1, -1):
            if k < needed and total.max() + limits[k + 1] < least:
                return None
            span = self.postings(lists[k])
            total[self.places[span]] += self.impacts[span]
        return total


def _search_blocks(index: DataFrame, queries: Queries, best: int, id_type: str) -> DataFrame:
    """(query, item_id, doc_id, score): the best documents that each task found for each query."""
    size = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = size["docs"] or 0, size["terms"] or 0
    frequency = document_frequencies(index, queries.terms)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequency + 1))).astype(np.int64)
    shared = queries.shared()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = [np.zeros(0, np.int64)] * len(queries.own)
        doc = list(score)
        for batch in batches:
            for at in range(len(batch)):
                block = Block(batch.slice(at, 1).to_pylist()[0], queries, shared, weights, n_docs, n_terms)
                for q, terms in enumerate(queries.own):
                    least = int(score[q][-1]) if len(score[q]) == best else 1
                    total = block.scores(terms, max(least, 1))
                    if total is None:
                        continue
                    good = np.flatnonzero(total >= max(least, 1))
                    s, d = np.append(score[q], total[good]), np.append(doc[q], block.docs[good])
                    order = np.lexsort((d, -s))[:best]
                    score[q], doc[q] = s[order], d[order]
        query = np.repeat(np.arange(len(score)), [len(x) for x in score])
        yield pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int64()), queries.ids.take(pa.array(query)),
             pa.array(np.concatenate([*doc, np.zeros(0, np.int64)])), pa.array(np.concatenate([*score, np.zeros(0, np.int64)]))],
            names=["query", "item_id", "doc_id", "score"])

    return index.select("docs", "lengths", "terms", "ends", "places", "counts").mapInArrow(
        search, f"query long, item_id {id_type}, doc_id long, score long")


def search(index: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the `best` documents of an index for each distinct row of items (item_id, text).

    Equal scores rank by doc_id. The index is read once per QUERY_BYTES of
    query text, so neither the driver nor a task holds more queries than that.
    """
    items = items.select("item_id", "text").filter("text IS NOT NULL").distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = []
    for part in range(parts):
        queries = Queries.of(items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow())
        hits = _search_blocks(index, queries, best, id_type)
        for group in (["query", F.pmod("doc_id", F.lit(64))], ["query"]):
            place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id"))
            hits = hits.withColumn("rank", place).filter(F.col("rank") <= best)
        found.append(hits.select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, found)


def benchmark_neighbours(spark, tables_dir: str) -> DataFrame:
    """For each benchmark item the ten documents that share most with it."""
    index = saved(build_index(spark.read.parquet(f"{tables_dir}/documents.parquet")), "term-index")
    return search(index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
