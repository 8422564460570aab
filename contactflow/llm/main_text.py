"""The main text of web pages, found by a conditional random field over their blocks.

A page is cut into leaf blocks: runs of text between block-level tags. Each has
features from the tags and class names around it and from its text. A
linear-chain conditional random field labels the whole sequence; Viterbi
decoding gives the likeliest labelling, and the blocks of the article are kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from contactflow.llm.arrays import chunks
from contactflow.llm.page_layouts import labelled_page

TRAINING_PAGES = 500
# Comments, elements without text of their own, and tags. As in browsers, a tag left open goes on to the end of the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea|iframe|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br input button".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SAME = {"li": {"li"}, "p": {"p"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


@dataclass
class Block:
    """A block's text and features."""

    text: str
    features: list[str]


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page that hold text, in order. Character references are decoded, white space is one space."""
    out: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, 0, 0

    def add(piece: str) -> None:
        nonlocal linked
        parts.append(piece)
        linked += len(piece) if in_link else 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                out.append(Block(text, _features(text, open_tags, linked)))
            parts.clear()
        linked = 0

    for m in TOKEN.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if m[2] else 1
            elif tag == "br":
                parts.append(" ")
            if tag not in ("label", "button"):
                continue
        flush()
        if m[2]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    break
        elif tag not in VOID:
            if open_tags and (open_tags[-1][0] in SAME.get(tag, ()) or open_tags[-1][0] == "p" and tag in CLOSES_P):
                open_tags.pop()
            words = [w.lower() for v in NAMED.findall(m[4]) for w in NAME_WORD.findall("".join(v))] if m[4] else ()
            open_tags.append((tag, (f"in:{tag}", *(f"name:{w}" for w in words))))
    add(page[at:])
    flush()
    n = len(out)
    for i, block in enumerate(out):
        block.features.append(f"place:{4 * i // n}")
        if i in (0, n - 1):
            block.features.append("edge:first" if i == 0 else "edge:last")
    return out


def _features(text: str, open_tags: list[tuple[str, tuple[str, ...]]], linked: int) -> list[str]:
    found = {f for _, features in open_tags for f in features}
    own = open_tags[-1] if open_tags else ("none", ())
    found.add(f"own:{own[0]}")
    found.update(f"own:{f}" for f in own[1][1:])
    found.add(f"size:{min(len(text), 2000).bit_length()}")
    found.add(f"links:{min(4, 4 * linked // len(text))}")
    found.add(f"stop:{text[-1] in '.!?:;…'}")
    if "©" in text[:40]:
        found.add("sign:copyright")
    return list(found)


@dataclass
class BlockModel:
    """Weights for 'is article' per feature, and for each pair of neighbouring labels (0 other, 1 article)."""

    weights: dict[str, float] = field(default_factory=dict)
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def scores(self, found: list[Block]) -> list[float]:
        """Each block's score for being article, by its features alone."""
        get = self.weights.get
        return [sum(get(f, 0.0) for f in b.features) for b in found]

    def labels(self, found: list[Block]) -> list[int]:
        """The likeliest labelling, by Viterbi decoding."""
        (m00, m01), (m10, m11) = self.moves.tolist()
        best0, best1, back = 0.0, 0.0, []
        for i, s in enumerate(self.scores(found)):
            if i:
                from0, from1 = best1 + m10 > best0 + m00, best1 + m11 > best0 + m01
                best0, best1 = max(best0 + m00, best1 + m10), max(best0 + m01, best1 + m11)
                back.append((from0, from1))
            best1 += s
        label = int(best1 > best0)
        out = [label]
        for step in reversed(back):
            label = int(step[label])
            out.append(label)
        return out[::-1] if found else []

    def text(self, page: str | None) -> str:
        """The main text of a page, blocks set apart by an empty line; empty if there is none."""
        found = blocks(page or "")
        return "\n\n".join(b.text for b, keep in zip(found, self.labels(found), strict=True) if keep)


def fit(pages: Iterable[tuple[str, set[str]]], epochs: int = 8, rate: float = 0.3, decay: float = 1e-4) -> BlockModel:
    """Fit by stochastic gradient steps on the likelihood of pages, given as (html, texts of the article's blocks)."""
    index: dict[str, int] = {}
    data = []
    for page, texts in pages:
        found = blocks(page)
        if found:
            rows = [[index.setdefault(f, len(index)) for f in b.features] for b in found]
            data.append((np.concatenate(rows), np.cumsum([0, *map(len, rows)]), np.array([b.text in texts for b in found], int)))
    weights, seen = np.zeros(len(index)), np.full(len(index), 1e-2)
    moves, moved = np.zeros((2, 2)), np.full((2, 2), 1e-2)
    order = np.random.default_rng(1)
    for _ in range(epochs):
        for k in order.permutation(len(data)):
            flat, cut, y = data[k]
            emit = np.exp(np.column_stack([np.zeros(len(y)), np.clip(np.add.reduceat(weights[flat], cut[:-1]), -30, 30)]))
            step, n = np.exp(moves), len(y)
            ahead, behind = np.empty((n, 2)), np.ones((n, 2))
            ahead[0] = emit[0] / emit[0].sum()
            for i in range(1, n):
                ahead[i] = (ahead[i - 1] @ step) * emit[i]
                ahead[i] /= ahead[i].sum()
            for i in range(n - 2, -1, -1):
                behind[i] = step @ (emit[i + 1] * behind[i + 1])
                behind[i] /= behind[i].sum()
            likely = ahead * behind
            likely /= likely.sum(1, keepdims=True)
            pairs = ahead[:-1, :, None] * step * (emit[1:] * behind[1:])[:, None, :]
            pairs /= pairs.sum((1, 2), keepdims=True)
            true = np.zeros((2, 2))
            np.add.at(true, (y[:-1], y[1:]), 1)
            gradient = np.bincount(flat, np.repeat(y - likely[:, 1], np.diff(cut)), len(index)) - decay * weights
            seen += gradient**2
            weights += rate * gradient / np.sqrt(seen)
            change = true - pairs.sum(0) - decay * moves
            moved += change**2
            moves += rate * change / np.sqrt(moved)
    return BlockModel({f: float(weights[i]) for f, i in index.items()}, moves)


def with_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """(page_id, url, text, n_chars) per page; a null html has an empty text."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html", 2_000_000):
            texts = [model.text(x) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extracted, "page_id long, url string, text string, n_chars long")


def main_texts(spark, tables_dir: str) -> DataFrame:
    """The main text of every page, by a model fitted to labelled page layouts."""
    return with_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"), fit(map(labelled_page, range(TRAINING_PAGES))))
