"""Periodic runs: stretches of a text that repeat one sequence of words at least twice.

A run has a smallest period: words that many places apart are equal. It is maximal, so
no neighbouring word continues it. Periods below `SMALL` are compared directly. Longer
ones are found on dyadic scales. At scale t a string synchronising set marks the
positions whose hash of t words is the least nearby, so equal surroundings are marked
alike. If a run has a period from 4t to 8t, two marks one period apart see equal words,
and all such pairs propose their distance as period. Stretches that are themselves
periodic by a third of t would hold too many marks and get none. They are known from
smaller scales; where two of the same period meet, the distances that carry one into
the other are proposed instead. Each proposal is extended as far as it holds.

Words are compared by 64-bit hashes. All texts of a block are searched at once, parted
by words that stand nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortrank.llm.words import mixed, text_blocks, word_hashes

SMALL = 16
RUNS = "array<struct<start:long,length:long,period:long>>"
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def equal_stretches(w: np.ndarray, period: int, least: int) -> np.ndarray:
    """Start, end and period of each maximal stretch of `least` words or more that has this period."""
    same = np.zeros(len(w) - period + 2, np.int8)
    same[1:-1] = w[:-period] == w[period:]
    edge = np.diff(same)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + period
    long = end - start >= least
    return np.stack([start[long], end[long], np.full(long.sum(), period)], 1)


def _least_ahead(x: np.ndarray, size: int) -> np.ndarray:
    """The least of the `size` values from each position on; `size` is a power of two, past the end is nothing."""
    x, step = x.copy(), 1
    while step < size:
        np.minimum(x[:-step], x[step:], out=x[:-step])
        step *= 2
    return x


def synchronising_set(hashes: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions whose hash is the least among the next `scale`, or is so seen from `scale` words before.

    Words within stretches of a period up to a third of `scale` take no part."""
    covers = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]
    inside = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(inside, covers[:, 0], 1)
    np.add.at(inside, covers[:, 1] - scale + 1, -1)
    ids = np.where(np.cumsum(inside)[:-1] > 0, ~_U(0), hashes)
    last = len(ids) - scale
    least = np.minimum(_least_ahead(ids, scale)[:last], ids[scale:])
    return np.flatnonzero((least != ~_U(0)) & ((least == ids[:last]) | (least == ids[scale:])))


def marked_pairs(marks: np.ndarray, context: np.ndarray, low: int, high: int) -> np.ndarray:
    """Pairs (position, distance) of marks with equal context at distances from `low` to below `high`."""
    order = np.lexsort((marks, context[marks]))
    marks, seen, found, step = marks[order], context[marks[order]], [], 1
    while step < len(marks):
        distance = marks[step:] - marks[:-step]
        near = (seen[step:] == seen[:-step]) & (distance < high)
        if not near.any():
            break
        take = near & (distance >= low)
        found.append(np.stack([marks[:-step][take], distance[take]], 1))
        step += 1
    return np.concatenate([np.zeros((0, 2), np.int64), *found])


def met_pairs(w: np.ndarray, runs: np.ndarray, low: int, high: int) -> np.ndarray:
    """Pairs (position, distance) where a periodic stretch meets the next of the same period.

    A distance carries the first stretch into the second, word by word, if it moves it by
    whole periods; those from `low` to below `high` and up to the length of both are given.
    """
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    a, b = runs[:-1], runs[1:]
    fits = np.minimum(a[:, 1] - a[:, 0], b[:, 1] - b[:, 0]) + a[:, 2]
    found = []
    for k in np.flatnonzero((a[:, 2] == b[:, 2]) & (b[:, 0] <= a[:, 1]) & (fits >= low) & (3 * a[:, 2] <= low // 4)):
        p, last, start = int(a[k, 2]), int(a[k, 1]), int(b[k, 0])
        for shift in range(p):
            if np.array_equal(w[last - p:last], w[start + shift:start + shift + p]):
                first = start + shift - (last - p)
                most = min(high, int(fits[k]) + 1, len(w) - start + 1)
                distance = np.arange(first + -(-(low - first) // p) * p, most, p)
                found.append(np.stack([np.full(len(distance), start - 1), distance], 1))
                break
    return np.concatenate([np.zeros((0, 2), np.int64), *found])


class _Reach:
    """How far two places of a word sequence agree, by hashes of prefixes."""

    def __init__(self, w: np.ndarray):
        steps = np.full(len(w) + 1, _BASE, _U)
        steps[0] = 1
        self.powers = np.cumprod(steps, dtype=_U)
        self.sums = np.concatenate([np.zeros(1, _U), np.cumsum(w * self.powers[:-1], dtype=_U)])

    def _equal(self, at: np.ndarray, by: np.ndarray, n: np.ndarray) -> np.ndarray:
        s = self.sums
        return (s[at + n] - s[at]) * self.powers[by] == s[at + by + n] - s[at + by]

    def stretch(self, pairs: np.ndarray) -> np.ndarray:
        """The maximal stretch, as start, end and period, that has each pair's distance as period around its position."""
        at, by = pairs.T
        size = len(self.sums) - 1
        ahead, back = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for bit in reversed(range(size.bit_length())):
            more = np.minimum(ahead + (1 << bit), size - by - at)
            ahead = np.where(self._equal(at, by, more), more, ahead)
            more = np.minimum(back + (1 << bit), at)
            back = np.where(self._equal(at - more, by, more), more, back)
        return np.stack([at - back, at + by + ahead, by], 1)


def _longest_repeating(w: np.ndarray, first: np.ndarray) -> int:
    """Words of the longest text in which some `SMALL` consecutive words stand twice."""
    h = _window(w, SMALL)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(h)]
    order = np.argsort(h, kind="stable")
    again = (h[order[1:]] == h[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    return int(np.diff(first)[owner[order[1:][again]]].max(initial=0))


def _doubled(h: np.ndarray, size: int) -> np.ndarray:
    """Hashes of twice as many words from each position, from those of `size`; zero where they pass the end."""
    out = np.zeros(len(h), _U)
    out[:-size] = mixed(h[:-size] * _U(_BASE) + h[size:])
    return out


def _window(w: np.ndarray, size: int) -> np.ndarray:
    step = 1
    while step < size and step < len(w):
        w, step = _doubled(w, step), 2 * step
    return w[:max(0, len(w) - size + 1)]


def find_runs(words: np.ndarray, first: np.ndarray, least: int = 12) -> np.ndarray:
    """All runs of `least` words or more, by start and period, as rows of start, end and smallest period.

    `words` are hashes, `first` the index of each text's first word and the number of words.
    """
    texts = len(first) - 1
    shift = np.repeat(np.arange(texts), np.diff(first))
    w = np.empty(len(words) + texts, _U)
    w[np.arange(len(words)) + shift] = words
    w[first[1:] + np.arange(texts)] = mixed(~np.arange(texts, dtype=_U))  # parts two texts
    starts = first + np.arange(texts + 1)
    longest = int(np.diff(first).max(initial=0))
    runs = [equal_stretches(w, p, max(2 * p, 4)) for p in range(1, min(SMALL, longest // 2 + 1))]
    runs = _smallest(np.concatenate([np.zeros((0, 3), np.int64), *runs]))
    longest = _longest_repeating(w, starts) if longest >= 2 * SMALL else 0
    scale = SMALL // 4
    if longest >= 8 * scale:
        reach, hashes = _Reach(w), _doubled(_doubled(w, 1), 2)
    while longest >= 8 * scale:
        context = _doubled(hashes, scale)
        marks = synchronising_set(hashes, scale, runs)
        pairs = np.concatenate([marked_pairs(marks, context, 4 * scale, 8 * scale),
                                met_pairs(w, runs, 4 * scale, 8 * scale)])
        found = reach.stretch(np.unique(pairs, axis=0)) if len(pairs) else np.zeros((0, 3), np.int64)
        runs = _smallest(np.concatenate([runs, found[found[:, 1] - found[:, 0] >= 2 * found[:, 2]]]))
        hashes, scale = context, 2 * scale
    runs = runs[runs[:, 1] - runs[:, 0] >= least]
    runs[:, :2] -= np.searchsorted(starts, runs[:, :1], "right") - 1
    return runs


def _smallest(runs: np.ndarray) -> np.ndarray:
    """One row per stretch, with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _without(text: bytes, runs: np.ndarray) -> bytes:
    """The words that no run repeats, joined by one space."""
    words = text.split()
    if len(runs):
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
        np.add.at(cover, runs[:, 1], -1)
        words = compress(words, np.cumsum(cover)[:-1] == 0)
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Per row of `docs`: `doc_id`, its `runs` of `least` words or more, and `collapsed`.

    Words stand between white space (0x09-0x0D, 0x20) and count from 0. `runs` come by
    start and period. `collapsed` is the text without the words that a run repeats after
    its first period, with one space between words. A null or empty text has no run and
    an empty `collapsed`. Rows that repeat, or lack an id, are each judged on their own.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for low, high, data, offsets in text_blocks(batch.column("text")):
                words, first = word_hashes(data, offsets)
                runs = find_runs(words, first, least)
                at = np.searchsorted(runs[:, 0], first)
                owner = np.repeat(np.arange(high - low), np.diff(at))
                local = runs - np.stack([first[owner], first[owner], np.zeros(len(owner), np.int64)], 1)
                raw = data.tobytes()
                kept = [_without(raw[offsets[i]:offsets[i + 1]], local[at[i]:at[i + 1]]).decode()
                        for i in range(high - low)]
                values = pa.StructArray.from_arrays(
                    [pa.array(local[:, 0]), pa.array(local[:, 1] - local[:, 0]), pa.array(local[:, 2])],
                    fields=list(kind.value_type))
                found = pa.ListArray.from_arrays(pa.array(at, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([ids.slice(low, high - low), found.cast(kind), pa.array(kept)],
                                                 ["doc_id", "runs", "collapsed"])
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id long, runs {RUNS}, collapsed string")
