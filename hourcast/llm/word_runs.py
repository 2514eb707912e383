"""Runs of repeated words: stretches in which a sequence of words follows itself several times.

The words of many texts form one sequence, which recompression turns into a grammar: in turn, blocks of
one symbol and pairs of neighbours become symbols of the next level, until no symbol occurs twice. Equal
stretches of words get equal symbols but for their ends, so the length of the longest common extension of
two places is found by climbing the levels while the symbols agree and going down again where they part.

A run of period q holds two words that lie q apart on a grid of a few q. All such grid points of all
periods, n log n for n words, are tried at once, and extended in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from hourcast.llm.texts import flat_bytes, text_function

TRIED_TOGETHER = 1 << 20
SHAPE = "runs array<struct<start long, length long, period long>>, n_words long, collapsed string"


def spans(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each of the ``sizes``, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(first - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


class Grammar:
    """Levels of symbols over a sequence in which no symbol of the last place occurs elsewhere."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = [symbols]
        self.first: list[np.ndarray] = []  # per level above: where each symbol's part starts in the level below
        self.above: list[np.ndarray] = []  # the symbol above that holds each place
        self.blocks: list[bool] = []
        random = np.random.default_rng(0)
        kinds = int(symbols.max(initial=0)) + 1
        while kinds < len(symbols):
            starts = np.append(True, symbols[1:] != symbols[:-1])
            if blocks := not starts.all():
                first = np.flatnonzero(starts)
                second = np.diff(np.append(first, len(symbols)))
            else:
                left = random.integers(2, size=kinds, dtype=np.int8)[symbols] == 1
                starts[1:] = ~(left[:-1] & ~left[1:])
                first = np.flatnonzero(starts)
                pair = np.diff(np.append(first, len(symbols))) == 2
                second = np.zeros(len(first), np.int64)
                second[pair] = 1 + symbols[first[pair] + 1]
            found, above = np.unique(symbols[first] * (int(second.max()) + 1) + second, return_inverse=True)
            self.blocks.append(blocks)
            self.first.append(np.append(first, len(symbols)))
            self.above.append(np.cumsum(starts) - 1)
            symbols, kinds = above.astype(np.int64), len(found)
            self.symbols.append(symbols)

    def step(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How far equal symbols at a and b can be passed at once: the shorter rest of a block, or one symbol."""
        if not self.blocks[level]:
            return np.ones(len(a), np.int64)
        ends, above = self.first[level], self.above[level]
        return np.minimum(ends[above[a] + 1] - a, ends[above[b] + 1] - b)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols that follow from the places a and b on, for pairs of different places."""
        start, a, b = a, a.copy(), b.copy()
        parted = np.full(len(a), len(self.first))  # the level at which different symbols were met
        going = np.arange(len(a))
        for level, (first, above) in enumerate(zip(self.first, self.above)):
            symbols = self.symbols[level]
            for _ in range(2):  # after two equal symbols at most, both places start a part
                x, y = a[going], b[going]
                inside = going[(first[above[x]] != x) | (first[above[y]] != y)]
                x, y = a[inside], b[inside]
                equal = symbols[x] == symbols[y]
                step = np.where(equal, self.step(level, x, y), 0)
                a[inside] += step
                b[inside] += step
                parted[inside[~equal]] = level
                going = going[parted[going] > level]
            x, y = a[going], b[going]
            apart = (first[above[x]] != x) | (first[above[y]] != y)
            parted[going[apart]] = level
            going = going[~apart]
            a[going], b[going] = above[a[going]], above[b[going]]
            differ = self.symbols[level + 1][a[going]] != self.symbols[level + 1][b[going]]
            parted[going[differ]] = level + 1
            going = going[~differ]
        for level in reversed(range(len(self.first))):
            own = np.flatnonzero(parted > level)
            x, y = self.first[level][a[own]], self.first[level][b[own]]
            step = np.where(self.symbols[level][x] == self.symbols[level][y], self.step(level, x, y), 0)
            a[own], b[own] = x + step, y + step
        return a - start


def grid(words: np.ndarray, at: np.ndarray, copies: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which a run can lie: every run of ``copies`` periods and ``least`` words has one.

    Such a run has a stretch of places whose words recur one period later, and the grid is no wider than it.
    """
    sizes = np.diff(at)
    periods = np.where(sizes >= least, sizes // copies, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = spans(np.ones(len(sizes), np.int64), periods)
    width = np.maximum(copies * period, least) - period
    points = -(-(sizes[text] - period) // width)
    total = np.cumsum(points)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(total, total[first] + TRIED_TOGETHER)))
        own = slice(first, last)
        q = np.repeat(period[own], points[own])
        place = np.repeat(at[text[own]], points[own]) + spans(np.zeros(last - first, np.int64), points[own]) * np.repeat(width[own], points[own])

        def recurs(places: np.ndarray, q: np.ndarray) -> np.ndarray:
            return words.take(places, mode="clip") == words.take(places + q, mode="clip")

        near = np.flatnonzero(recurs(place, q))
        place, q = place[near], q[near]
        near = recurs(place + 1, q) | recurs(place - 1, q)  # the stretch has two places at least
        yield place[near], q[near]
        first = last


def find_runs(words: np.ndarray, at: np.ndarray, copies: int = 4, least: int = 6) -> np.ndarray:
    """All runs of the texts whose words are ``words[at[i] : at[i + 1]]``, as rows (start in words, length, period).

    A run repeats its smallest period ``copies`` times at least, has ``least`` words or more and can't be
    extended. ``copies`` is 3 or more. Rows are in order of start, then period.
    """
    tried = [np.searchsorted(at, place, "right") - 1 for place, _ in grid(words, at, copies, least)]
    texts = np.unique(np.concatenate(tried)) if tried else np.empty(0, np.int64)
    if not len(texts):
        return np.empty((0, 3), np.int64)
    # Only texts with such places are compressed, each between two marks that occur nowhere else.
    sizes = np.diff(at)[texts]
    own = np.append(0, np.cumsum(sizes + 1)) + 1
    kinds = int(words.max()) + 1
    symbols = np.full(own[-1], -1, np.int64)
    symbols[spans(own[:-1], sizes)] = words[spans(at[texts], sizes)]
    marks = np.flatnonzero(symbols < 0)
    symbols[marks] = kinds + np.arange(len(marks))
    _, symbols = np.unique(symbols, return_inverse=True)
    ahead, back = Grammar(symbols), Grammar(symbols[::-1])

    runs = [np.empty((0, 3), np.int64)]
    inner = symbols[spans(own[:-1], sizes)]
    inner_at = np.append(0, np.cumsum(sizes))
    for place, q in grid(inner, inner_at, copies, least):
        text = np.searchsorted(inner_at, place, "right") - 1
        place = place + text + 1
        before = back.common(len(symbols) - place, len(symbols) - place - q)
        length = before + q + ahead.common(place, place + q)
        start = place - before - own[text] + at[texts[text]]
        found = np.stack([start, length, q], axis=1)[length >= np.maximum(copies * q, least)]
        runs.append(np.unique(found, axis=0))
    rows = np.unique(np.concatenate(runs), axis=0)
    # Multiples of the smallest period give the same stretch again, in later rows.
    return rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[: len(rows)]]


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words in one array, the offsets of the words in it, and those of the texts among the words."""
    flat, at = flat_bytes(texts)
    inside = (flat != 0x20) & ((flat < 0x09) | (flat > 0x0D))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = at[:-1][at[:-1] < len(flat)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    return flat[inside], np.append((np.cumsum(inside) - 1)[starts], inside.sum()), np.searchsorted(starts, at)


def joined(letters: np.ndarray, ends: np.ndarray, at: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Texts of the ``kept`` words, with one blank between two."""
    sizes = np.diff(ends)[kept]
    at = np.append(0, np.cumsum(kept))[at]
    blank = np.ones(len(sizes), np.int64)
    blank[at[:-1][at[:-1] < at[1:]]] = 0
    last = np.cumsum(sizes + blank)
    out = np.full(last[-1] if len(last) else 0, ord(" "), np.uint8)
    out[spans(last - sizes, sizes)] = letters[np.repeat(kept, np.diff(ends))]
    offsets = np.append(0, last)[at]
    return pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())


def repeated_words(texts: Column, copies: int = 4, least: int = 6) -> Column:
    """Finds the runs of each text and removes their repetitions.

    Words are parted by white space. Returns a struct: ``runs``, an array of start (word number from 0),
    length and period in words, in order of start and then period; ``n_words``; and ``collapsed``, the words
    without those that any run holds after its first period, joined by one blank. A null text has no words.
    """

    def found(part: pa.Array) -> pa.Array:
        letters, ends, at = split_words(part)
        spelled = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)])
        words = spelled.dictionary_encode().indices.to_numpy().astype(np.int64)
        start, length, period = find_runs(words, at, copies, least).T
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        runs_at = np.searchsorted(start, at)
        own = np.searchsorted(at, start, "right") - 1
        runs = pa.StructArray.from_arrays([pa.array(start - at[own]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(runs_at, pa.int32()), runs), pa.array(np.diff(at), pa.int64()),
             joined(letters, ends, at, np.cumsum(change)[:-1] == 0)], ["runs", "n_words", "collapsed"])

    return text_function(found, SHAPE)(texts)
