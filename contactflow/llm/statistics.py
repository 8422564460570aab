"""Counts and ratios that describe the form of whole texts."""

from __future__ import annotations

import numpy as np

from contactflow.llm.arrays import Texts, mix, runs

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
LETTER = UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 0xC0)
DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
MARK = np.isin(np.arange(256), np.frombuffer(b".,;:!?'\"()-", np.uint8))
REPEAT_WINDOW = 8


def repeated_words(texts: Texts, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words inside runs of `window` words that occur twice or more in it."""
    rows = texts.word_rows()
    at, found = runs(texts.words(), rows, window)
    if not len(at):
        return np.zeros(len(texts), np.int64)
    key = mix(found + rows[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    cover = np.zeros(len(rows) + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.subtract.at(cover, at[twice] + window, 1)
    return np.bincount(rows[np.cumsum(cover[:-1]) > 0], minlength=len(texts))


def line_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word, and those of them equal to an earlier line."""
    cut = np.zeros(len(texts.data) + 1, bool)
    cut[texts.bounds] = True
    breaks = np.flatnonzero(texts.data == 10)
    start = np.union1d(np.flatnonzero(cut)[:-1], breaks + 1)
    start = start[start < len(texts.data)]
    end = np.append(start, len(texts.data))[1:]
    end = end - (texts.data[end - 1] == 10)
    worded = np.searchsorted(texts.start, end) > np.searchsorted(texts.start, start)
    start, end = start[worded], end[worded]
    row = np.searchsorted(texts.bounds, start, side="right") - 1
    key = mix(texts.hashes(start, end) + row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, first = np.unique(key, return_index=True)
    lines = np.bincount(row, minlength=len(texts))
    return lines, lines - np.bincount(row[first], minlength=len(texts))


def counts(texts: Texts) -> dict[str, np.ndarray]:
    """Exact counts per text, by name."""
    inside = ~SPACE_OR_CONTINUATION[texts.data]
    lines, dup_lines = line_counts(texts)
    return {
        "n_words": texts.word_counts(),
        "word_chars": texts.per_text(inside),
        "n_symbols": texts.per_text(SYMBOLS[texts.data]),
        "n_lines": lines,
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated_words(texts),
    }


SPACE_OR_CONTINUATION = np.zeros(256, bool)
SPACE_OR_CONTINUATION[[9, 10, 11, 12, 13, 32]] = True
SPACE_OR_CONTINUATION[0x80:0xC0] = True

FORM_FEATURES = ("log_words", "word_length", "word_length_spread", "upper", "letters", "digits", "marks", "symbols",
                 "doubled_marks", "lines", "dup_lines", "repeat_words", "distinct_words", "repeated_neighbours",
                 "capitalised")


def form(texts: Texts) -> np.ndarray:
    """One row of FORM_FEATURES per text, each of moderate size; a text without words has zeros."""
    found = counts(texts)
    n, chars = np.maximum(found["n_words"], 1), np.maximum(found["word_chars"], 1)
    rows, words, data = texts.word_rows(), texts.words(), texts.data
    size = len(texts)
    length = (texts.end - texts.start).astype(float)
    mean = np.bincount(rows, length, size) / n
    spread = np.sqrt(np.maximum(np.bincount(rows, length**2, size) / n - mean**2, 0))
    mark = MARK | SYMBOLS
    doubled = np.zeros(len(data), bool)
    doubled[1:] = mark[data[1:]] & (data[1:] == data[:-1])
    key = mix(words + rows.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, first = np.unique(key, return_index=True)
    again = np.zeros(len(words), bool)
    again[1:] = key[1:] == key[:-1]
    share = lambda flags, of: texts.per_text(flags) / of
    letters = np.maximum(texts.per_text(LETTER[data]), 1)
    out = np.column_stack([
        np.log1p(found["n_words"]), np.log1p(mean), np.log1p(spread), share(UPPER[data], letters),
        share(LETTER[data], chars), share(DIGIT[data], chars), share(MARK[data], chars), share(SYMBOLS[data], chars),
        share(doubled, chars), np.log1p(found["n_lines"]), found["n_dup_lines"] / np.maximum(found["n_lines"], 1),
        found["n_repeat_words"] / n, np.bincount(rows[first], minlength=size) / n,
        np.bincount(rows[again], minlength=size) / n,
        np.bincount(rows[UPPER[data[texts.start]]], minlength=size) / n])
    return out * (found["n_words"] > 0)[:, None]
