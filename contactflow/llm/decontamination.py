"""Benchmark passages in documents, lightly edited ones too.

Windows of the benchmark items' sizes are laid at every word of every text. A
random walk (the CGK embedding) turns edit distance into Hamming distance:
windows within a few edits of an item agree with it at most places of the
embedded strings. Hashes of a few sampled places, drawn again and again until
the wanted recall is reached, name the pairs to compare, and the exact edit
distance decides. Edits leave some piece of an item whole when there are more
pieces than edits, so only windows that hold two whole pieces about where they
belong are embedded; that loses none. Items too short for two pieces may have
no edits and are compared wherever their one piece is met. Items under PIECE
bytes, such as the answer "yes", are found as whole words; as many clean texts
hold such words, they only cost a document its place if they are all it says.

Texts are compared in lower case (A to Z) with one space between words.
Benchmark items go to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from contactflow.llm.arrays import Texts, chunks, mix

MAX_EDITS = 0.08
PIECE = 9
TABLE_BITS = 22
PLACES = 4
AGREEMENT = 0.6
RECALL = 0.99
WALKS = 3
LEAST_AGREEMENT = 0.3
CLASS_WIDTH = 1.25
ITEMS_PER_BLOCK = 2_000
CHUNK_BYTES = 2_000_000


def spaced(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts with one space between words and a zero byte after each text; where words and texts begin."""
    length = texts.end - texts.start
    begin = np.cumsum(length + 1) - length - 1
    out = np.full(int((length + 1).sum()), 32, np.uint8)
    inside = np.repeat(texts.start - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))
    out[np.repeat(np.arange(len(length)), length) + np.arange(len(inside))] = texts.data[inside]
    bounds = np.append(begin, len(out))[texts.first]
    out[bounds[1:][np.diff(texts.first) > 0] - 1] = 0
    return out, begin, bounds


def _pieces(data: np.ndarray) -> np.ndarray:
    """A hash of the PIECE bytes from each place on."""
    one = data.astype(np.uint32)
    two = one[:-1] | one[1:] << np.uint32(8)
    four = two[:-2] | two[2:] << np.uint32(16)
    return four[:-5] * np.uint32(0x9E3779B1) ^ four[4:-1] * np.uint32(0x85EBCA77) ^ one[8:] * np.uint32(0xC2B2AE3D)


def allowed_edits(size: int) -> int:
    """The edits that an item of so many bytes may have; so few that two pieces of PIECE bytes stay whole."""
    return min(int(MAX_EDITS * size), max(size // PIECE - 2, 0))


def embedded(data: np.ndarray, start: np.ndarray, steps: np.ndarray, seed: int) -> np.ndarray:
    """The symbols that random walks over data meet at the given steps, a row per start.

    A walk stays or moves on by a coin that depends on the step and the byte,
    so two walks that an edit has set apart soon meet again.
    """
    coins = np.random.default_rng(seed).integers(0, 2, (int(steps[-1]) + 1, 256), np.int64)
    at = start.copy()
    wanted = set(steps.tolist())
    out = []
    for step in range(int(steps[-1]) + 1):
        byte = data[np.minimum(at, len(data) - 1)]
        if step in wanted:
            out.append(byte)
        at += coins[step][byte]
    return np.stack(out, axis=1)


def edit_distance(item: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn the item into some part of text, and where that part ends (Myers' bit vectors)."""
    m = len(item)
    full, top = (1 << m) - 1, 1 << (m - 1)
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    up, down, score, best = full, 0, m, (m, 0)
    for j, c in enumerate(text):
        eq = masks.get(c, 0)
        x = (((eq & up) + up) ^ up) | eq | down
        rise, fall = down | ~(x | up) & full, up & x
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~((eq | down) | rise) & full, rise & (eq | down)
        if score < best[0]:
            best = (score, j + 1)
    return best


@dataclass
class ItemIndex:
    """Benchmark items ready to be looked for: their pieces, and hash tables per length class."""

    items: list[tuple[int, str]]

    def __post_init__(self) -> None:
        draws = math.ceil(math.log(1 - RECALL) / math.log(1 - AGREEMENT**PLACES))
        self.known = np.zeros(1 << TABLE_BITS, bool)
        pieces = []
        self.classes: list[tuple[int, list, np.ndarray, np.ndarray, np.ndarray]] = []
        sized = sorted((len(text.encode()), k) for k, (_, text) in enumerate(self.items))
        self.tiny = {n: self._as_numbers([k for m, k in sized if m == n]) for n in sorted({n for n, _ in sized if n < PIECE})}
        sized = [(n, k) for n, k in sized if n >= PIECE]
        while sized:
            size = sized[0][0]
            mine = [k for n, k in sized if n < size * CLASS_WIDTH or n == size]
            sized = sized[len(mine):]
            data = np.frombuffer(b"".join(self.items[k][1].encode() + b"\0" for k in mine) + bytes(PIECE), np.uint8)
            start = np.cumsum([0] + [len(self.items[k][1].encode()) + 1 for k in mine[:-1]])
            found = _pieces(data)
            for k, at in zip(mine, start, strict=True):
                n = len(self.items[k][1].encode())
                parts = min(allowed_edits(n) + 2, n // PIECE)
                pieces += [(int(found[at + i * n // parts]), k, i * n // parts) for i in range(parts)]
            random = np.random.default_rng(size)
            samples = [np.sort(random.choice(max(size, PLACES), PLACES, replace=False)) for _ in range(draws)]
            steps = np.unique(np.concatenate(samples))
            places = [np.searchsorted(steps, s) for s in samples]
            walks = self._walks(data, start, steps, size)
            keys = self._keys(walks, places)
            owner = np.tile(np.arange(len(mine)), len(places))
            order = np.argsort(keys, kind="stable")
            self.classes.append((size, [steps, places, np.array(mine)], walks, keys[order], owner[order]))
        self.pieces = np.array(sorted(set(pieces)), np.int64).reshape(-1, 3).T
        self.short = np.array([len(text.encode()) < 2 * PIECE for _, text in self.items])
        self.known[self.pieces[0] >> (32 - TABLE_BITS)] = True

    def _as_numbers(self, items: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of tiny items as numbers, in order, and the items."""
        found = sorted((int.from_bytes(self.items[k][1].encode(), "little"), k) for k in items)
        return np.array([n for n, _ in found], np.uint64), np.array([k for _, k in found])

    def _tiny_found(self, data: np.ndarray, begin: np.ndarray, bounds: np.ndarray, alone: bool) -> list[tuple[int, int, int]]:
        """(row, item, 0) for tiny items that stand in a text as whole words, or are the whole text if alone."""
        out: set[tuple[int, int, int]] = set()
        padded = np.append(data, np.zeros(PIECE, np.uint8))
        for n, (numbers, items) in self.tiny.items():
            at = begin[np.isin(padded[begin + n], (0, 32))]
            row = np.searchsorted(bounds, at, "right") - 1
            if alone:
                whole = (at == bounds[row]) & (at + n + 1 == bounds[row + 1])
                at, row = at[whole], row[whole]
            number = np.zeros(len(at), np.uint64)
            for i in range(n):
                number |= padded[at + i].astype(np.uint64) << np.uint64(8 * i)
            low, high = np.searchsorted(numbers, number), np.searchsorted(numbers, number, "right")
            for i in np.flatnonzero(high > low):
                out.update((int(row[i]), int(k), 0) for k in items[low[i] : high[i]])
        return sorted(out)

    @staticmethod
    def _met_twice(keys: np.ndarray) -> np.ndarray:
        """The keys that occur twice, counting those of the neighbouring words."""
        key, count = np.unique(keys, return_counts=True)
        count = np.append(count, 0)
        about = count[:-1].copy()
        for side in (-1, 1):
            at = np.searchsorted(key, key + side)
            about += np.where(np.append(key, -9)[at] == key + side, count[at], 0)
        return key[about >= 2]

    @staticmethod
    def _walks(data: np.ndarray, start: np.ndarray, steps: np.ndarray, size: int) -> np.ndarray:
        return np.stack([embedded(data, start, steps, size * WALKS + w) for w in range(WALKS)])

    @staticmethod
    def _keys(walks: np.ndarray, places: list) -> np.ndarray:
        """The hashes of all draws, one draw after another; the draws take turns over the walks."""
        out = []
        for draw, place in enumerate(places):
            key = np.full(walks.shape[1], draw + 1, np.uint64)
            for p in place:
                key = key * np.uint64(257) + walks[draw % WALKS][:, p]
            out.append(mix(key))
        return np.concatenate(out)

    def find(self, column: pa.Array, tiny_alone: bool = False) -> list[tuple[int, int, int]]:
        """(row, place of the item in items, edits) for every item found in a text; tiny ones only as whole texts if so wanted."""
        texts = Texts.of(column, lower=True)
        data, begin, bounds = spaced(texts)
        tiny = self._tiny_found(data, begin, bounds, tiny_alone)
        if len(data) < PIECE or not self.pieces.size:
            return tiny
        met = _pieces(data)
        at = np.flatnonzero(self.known[met >> np.uint32(32 - TABLE_BITS)])
        low, high = (np.searchsorted(self.pieces[0], met[at].astype(np.int64), side) for side in ("left", "right"))
        piece = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(int((high - low).sum()))
        place = np.repeat(at, high - low) - self.pieces[2, piece]
        word = np.minimum(np.searchsorted(begin, place), len(begin) - 1)
        word -= (word > 0) & (place - begin[word - 1] < begin[word] - place)
        near_item = self._met_twice(self.pieces[1, piece] * (len(begin) + 2) + word)
        items, words = near_item // (len(begin) + 2), near_item % (len(begin) + 2)
        rows = texts.word_rows()
        pairs: dict[tuple[int, int], list[int]] = {}
        alone = np.flatnonzero(self.short[self.pieces[1, piece]])
        for row, k, start in zip(np.searchsorted(bounds, place[alone], "right") - 1, self.pieces[1, piece[alone]], place[alone], strict=True):
            pairs.setdefault((int(row), int(k)), []).append(int(start))
        for number, (size, (steps, places, mine), item_walks, keys, owner) in enumerate(self.classes):
            near = np.unique(words[np.isin(items, mine)])
            if not len(near):
                continue
            walks = self._walks(data, begin[near], steps, size)
            found = self._keys(walks, places)
            low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, "right")
            window = np.repeat(np.arange(len(found)) % len(near), high - low)
            item = owner[np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(window))]
            window, item = np.unique(np.stack([window, item]), axis=1)
            close = (walks[:, window] == item_walks[:, item]).mean(2).max(0) >= LEAST_AGREEMENT
            for w, k in zip(near[window[close]], mine[item[close]], strict=True):
                pairs.setdefault((int(rows[w]), int(k)), []).append(int(begin[w]))
        return tiny + [(row, k, edits) for (row, k), at in pairs.items()
                       if (edits := self._edits(data, bounds[row], bounds[row + 1], self.items[k][1], sorted(set(at)))) is not None]

    @staticmethod
    def _edits(data: np.ndarray, low: int, high: int, item: str, places: list[int]) -> int | None:
        """The fewest edits between the item and the text about any of the places, if they are few enough."""
        size = len(item.encode())
        allowed, best = allowed_edits(size), None
        around = 2 * allowed + PIECE
        spans: list[list[int]] = []
        for at in places:
            if not spans or at > spans[-1][1]:
                spans.append([max(low, at - around), at])
            spans[-1][1] = min(high - 1, at + size + around)
        for start, stop in spans:
            edits, _ = edit_distance(item, data[start:stop].tobytes().decode("utf-8", "ignore"))
            if edits <= allowed and (best is None or edits < best):
                best = edits
        return best


def item_blocks(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The distinct items (item_id, text) that have words, in blocks."""
    block: list[tuple[int, str]] = []
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for row in benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct().orderBy("item_id", "text").toLocalIterator():
        words = row["text"].encode().lower().split() if row["text"].isascii() else row["text"].translate(lower).encode().split()
        if words:
            block.append((row["item_id"], b" ".join(words).decode()))
        if len(block) == ITEMS_PER_BLOCK:
            yield ItemIndex(block)
            block = []
    if block:
        yield ItemIndex(block)


def passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, item_chars): every benchmark item found in a document, with at most MAX_EDITS of its length edited."""
    schema = "doc_id long, item_id long, edits int, item_chars int"

    def searched(index: ItemIndex) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, most=CHUNK_BYTES):
                found = index.find(batch.column("text"))
                rows = pa.array([r for r, _, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), pa.array([index.items[k][0] for _, k, _ in found], pa.int64()),
                     pa.array([e for _, _, e in found], pa.int32()), pa.array([len(index.items[k][1]) for _, k, _ in found], pa.int32())],
                    names=["doc_id", "item_id", "edits", "item_chars"])

        return documents.select("doc_id", "text").mapInArrow(search, schema)

    found = [searched(index) for index in item_blocks(benchmark)]
    return reduce(DataFrame.union, found) if found else documents.sparkSession.createDataFrame([], schema)


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item. Items under PIECE bytes only count as whole texts."""

    def cleaned(source: DataFrame, index: ItemIndex) -> DataFrame:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, most=CHUNK_BYTES):
                keep = np.ones(len(batch), bool)
                keep[[r for r, _, _ in index.find(batch.column("text"), tiny_alone=True)]] = False
                yield batch.filter(pa.array(keep))

        return source.mapInArrow(clean, source.schema)

    return reduce(cleaned, item_blocks(benchmark), documents)


def benchmark_passages(spark, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
