"""Exact links between 64-bit fingerprints at a small Hamming distance.

Two fingerprints within ``max_bits`` differ by at most ``max_bits // 2``
in one of their 32-bit halves. Each half has its own vantage-point tree:
every inner node splits the fingerprints at a distance from a vantage
point. By the triangle inequality a fingerprint can only have neighbours
across a boundary if its distance from the vantage point is within the
radius of that boundary, so it is sent to its own leaf and to the few
leaves whose boundary it overlaps. Leaves are searched independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# Fingerprints on the driver to place the vantage points, and the size of a
# leaf that the top trees aim at. Neither changes which links are found.
SAMPLE = 32_768
LEAF = 4_096
# Most distances held at once while a leaf is searched.
BLOCK = 4_000_000

HALVES = (0, 32)


def half(values: np.ndarray, shift: int) -> np.ndarray:
    return (values >> np.uint64(shift)).astype(np.uint32)


def boundary(distances: np.ndarray) -> int:
    """A distance that leaves points on both sides of it."""
    return int(min(np.median(distances), distances.max() - 1))


def build_tree(sample: np.ndarray, leaf: int):
    """Nested ``(vantage, limit, inner, outer)``; a leaf is its number."""
    numbers = iter(range(len(sample) + 1))

    def split(points: np.ndarray):
        if len(points) <= leaf:
            return next(numbers)
        vantage = points[len(points) // 2]
        distances = np.bitwise_count(points ^ vantage)
        if not distances.any():
            return next(numbers)
        limit = boundary(distances)
        inside = distances <= limit
        return vantage, limit, split(points[inside]), split(points[~inside])

    return split(sample)


def route(tree, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Leaves to visit: ``(leaf, positions, whether the leaf is the point's own)``."""
    stack = [(tree, np.arange(len(points)), np.ones(len(points), bool))]
    while stack:
        node, at, home = stack.pop()
        if not len(at):
            continue
        if isinstance(node, int):
            yield node, at, home
            continue
        vantage, limit, inner, outer = node
        distances = np.bitwise_count(points[at] ^ vantage).astype(np.int64)
        near, far = distances <= limit + radius, distances > limit - radius
        stack.append((inner, at[near], (home & (distances <= limit))[near]))
        stack.append((outer, at[far], (home & (distances > limit))[far]))


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the components of ``a[i]`` and ``b[i]`` for all i."""
    while True:
        x, y = labels[a], labels[b]
        if np.array_equal(x, y):
            return labels
        low = np.minimum(x, y)
        np.minimum.at(labels, x, low)
        np.minimum.at(labels, y, low)
        while not np.array_equal(labels, shorter := labels[labels]):
            labels = shorter


def leaf_links(values: np.ndarray, home: np.ndarray, shift: int, max_bits: int) -> np.ndarray:
    """Component label (a position) of each value, from all links of home values.

    Large leaves are split further by vantage points of their own; a leaf
    whose members agree in one half goes on with the other half.
    """
    labels = np.arange(len(values))
    stack = [(np.arange(len(values)), home, ((shift, max_bits // 2), (32 - shift, max_bits)))]
    while stack:
        at, own, views = stack.pop()
        members = at[own]
        if not len(members) or len(at) < 2:
            continue
        if len(members) * len(at) > BLOCK and views:
            (bits, radius), points = views[0], half(values[at], views[0][0])
            distances = np.bitwise_count(points ^ points[own][len(members) // 2]).astype(np.int64)
            if not distances[own].any():
                stack.append((at, own, views[1:]))
                continue
            limit = boundary(distances[own])
            for side, mine in ((distances <= limit + radius, distances <= limit),
                               (distances > limit - radius, distances > limit)):
                stack.append((at[side], (own & mine)[side], views))
            continue
        step = max(1, BLOCK // len(at))
        for start in range(0, len(members), step):
            block = members[start:start + step]
            x, y = np.nonzero(np.bitwise_count(values[block][:, None] ^ values[at][None, :]) <= max_bits)
            labels = merge(labels, block[x], at[y])
    return labels


def hamming_links(fingerprints: DataFrame, max_bits: int, column: str = "fingerprint") -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` holds distinct 64-bit values as longs. The result spans
    the groups of near fingerprints instead of listing every pair in them:
    two values are connected by a chain of returned links exactly when they
    are connected by a chain of pairs within ``max_bits``, and a leaf emits
    at most one link per value in it.
    """
    spark = fingerprints.sparkSession
    total = fingerprints.count()
    rows = fingerprints.select(column).orderBy(F.xxhash64(column), column).limit(SAMPLE).collect()
    sample = np.array([r[0] for r in rows], np.int64).view(np.uint64)
    leaf = max(8, len(sample) * LEAF // max(total, 1))
    trees = spark.sparkContext.broadcast({s: build_tree(half(sample, s), leaf) for s in HALVES})

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signed = batch[column].to_numpy()
            for shift, tree in trees.value.items():
                for number, at, home in route(tree, half(signed.view(np.uint64), shift), max_bits // 2):
                    yield pd.DataFrame({"shift": shift, "leaf": number, "value": signed[at], "home": home})

    def search(group: pd.DataFrame) -> pd.DataFrame:
        signed = group["value"].to_numpy()
        labels = leaf_links(signed.view(np.uint64), group["home"].to_numpy(), int(group["shift"].iloc[0]), max_bits)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pd.DataFrame({"a": signed[linked], "b": signed[labels[linked]]})

    spread = fingerprints.select(column).mapInPandas(visits, "shift int, leaf int, value long, home boolean")
    return materialize(spread.groupBy("shift", "leaf").applyInPandas(search, "a long, b long"), "hamming")
