"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words that repeats with some period at
least twice and cannot be extended. Runs are found through suffixes in order
of the words they share. Suffixes that share most words are united first, each
class keeping its positions in text order. Two positions that become
neighbours when their classes meet share exactly as many words as the class
does. If they are no further apart than that, the words between them repeat,
and a run starts at the first such pair.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SHORTEST_RUN = 12
FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
# A small class is put into a large one position by position up to this share of its size.
FEW = 1 / 16


def repeats_window(words: np.ndarray, size: int) -> bool:
    """Whether any ``size`` consecutive words may occur twice (always true if they do)."""
    count = len(words) - size + 1
    hashes = np.zeros(max(count, 0), np.uint64)
    for at in range(size if count > 1 else 0):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[at:at + count].astype(np.uint64) + np.uint64(1)
        hashes ^= hashes >> np.uint64(29)
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many words each shares with the one before it."""
    count = len(words)
    rank, width, levels = np.unique(words, return_inverse=True)[1] + 1, 1, []
    while True:
        levels.append((width, np.append(rank, 0)))
        if rank.max() == count:
            break
        later = np.zeros(count, np.int64)
        later[:max(count - width, 0)] = rank[width:]
        rank = np.unique(rank * (count + 1) + later, return_inverse=True)[1] + 1
        width *= 2
    order = np.empty(count, np.int64)
    order[rank - 1] = np.arange(count)
    shared = np.zeros(count, np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    # Equal ranks at a width mean equal words over that width, if both suffixes are that long.
    for width, level in reversed(levels):
        equal = (level[np.minimum(left, count)] == level[np.minimum(right, count)]) \
            & (np.maximum(left, right) + width <= count)
        for part in (left, right, shared[1:]):
            part[equal] += width
    return order, shared


def find_runs(words: np.ndarray, shortest: int = SHORTEST_RUN) -> list[tuple[int, int, int]]:
    """All runs of at least ``shortest`` words as ``(start, length, period)``, by start, then period.

    ``words`` holds a number for each word. A run of length n and period p
    has two suffixes p apart that share n - p words, at least half of
    ``shortest``, so classes that share less are never united.
    """
    least = (shortest + 1) // 2
    if len(words) < shortest or not repeats_window(words, least):
        return []
    order, shared = suffix_order(words)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    place, text = place.tolist(), words.tolist()
    parent = list(range(len(order)))
    members = {}
    runs = []

    def find(at: int) -> int:
        while parent[at] != at:
            parent[at] = at = parent[parent[at]]
        return at

    def unite(roots: list[int], common: int) -> None:
        """Merge neighbouring classes whose suffixes share exactly ``common`` words."""
        parts = [members.pop(root, None) or [int(order[root])] for root in roots]
        largest = max(range(len(parts)), key=lambda at: len(parts[at]))
        merged = parts.pop(largest)
        added = sorted(chain.from_iterable(parts))
        pairs = set()
        if len(added) > FEW * len(merged):
            merged = sorted(merged + added)
            pairs.update(zip(merged, merged[1:]))
        else:
            for position in added:
                merged.insert(bisect_left(merged, position), position)
            for position in added:
                at = bisect_left(merged, position)
                pairs.update(zip(merged[max(at - 1, 0):at + 1], merged[max(at, 1):at + 2]))
        for first, second in pairs:
            period = second - first
            if period <= common and period + common >= shortest and find(place[first]) != find(place[second]) \
                    and (first == 0 or text[first - 1] != text[second - 1]):
                runs.append((first, period + common, period))
        for root in roots:
            parent[root] = roots[largest]
        members[roots[largest]] = merged

    edges = np.flatnonzero(shared >= least)
    edges = edges[np.lexsort((edges, -shared[edges]))].tolist()
    for common, level in groupby(edges, key=lambda at: int(shared[at])):
        waiting: list[int] = []
        for at in level:
            left, right = find(at - 1), find(at)
            if waiting and waiting[-1] != left:
                unite(waiting, common)
                left, waiting = find(at - 1), []
            waiting = waiting or [left]
            waiting.append(right)
        unite(waiting, common)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(count: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``count`` words no run repeats: all but those after the first period of a run."""
    change = np.zeros(count + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return change.cumsum()[:count] == 0


def repeated_words(text: Column) -> Column:
    """Struct of a text's runs and the text without their repetitions.

    ``runs`` lists every run of at least 12 words by start, then period, with
    word numbers from 0. ``collapsed`` has the words, joined by one space,
    that are not a repetition within a run: each run keeps its first period.
    Words are what ASCII white space separates. A null or empty text has no
    words and no runs.
    """
    @F.pandas_udf(FOUND)
    def repeated(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for content in texts:
            words = (content or "").encode().split()
            numbers: dict[bytes, int] = {}
            runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64))
            kept = [words[at] for at in np.flatnonzero(without_repeats(len(words), runs))] if runs else words
            rows.append((len(words), runs, b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return repeated(text)
