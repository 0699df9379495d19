"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut into two halves and each half is quantised on its own, so
that k centroids a half make k * k cells. A query visits cells in order of
summed distance, found lazily with a heap, until they hold enough vectors;
these are compared with the query exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# Vectors that the centroids and the share of rows to visit are fitted on.
SAMPLE = 10_000
TRIALS = 200
CENTROIDS = 32
TARGET_RECALL = 0.97
# Vectors of a shard and queries that meet them in one task.
SHARD_ROWS = 16_384
QUERIES_TOGETHER = 8_192


def fit_centroids(points: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """Lloyd's algorithm from evenly spread sample points."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(steps):
        own = nearest(points, centres)
        for j in range(len(centres)):
            if (mine := own == j).any():
                centres[j] = points[mine].mean(0)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return distances(points, centres).argmin(1)


def cells_of(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    middle = books[0].shape[1]
    return nearest(vectors[:, :middle], books[0]) * len(books[1]) + nearest(vectors[:, middle:], books[1])


def traverse(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Cells in order of ``first[i] + second[j]``, each pair pushed once its smaller neighbours are out."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    x, y = first[a].tolist(), second[b].tolist()
    heap, reached = [(x[0] + y[0], 0, 0)], [0] * len(x)
    while heap:
        _, i, j = heapq.heappop(heap)
        reached[i] = j + 1
        yield int(a[i]) * len(b) + int(b[j])
        if i + 1 < len(x) and reached[i + 1] == j:
            heapq.heappush(heap, (x[i + 1] + y[j], i + 1, j))
        if j + 1 < len(y) and (i == 0 or reached[i - 1] > j + 1):
            heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))


def cells_to_visit(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], rows: np.ndarray,
                   enough: float) -> Iterator[list[int]]:
    """For each query the nearest cells that together hold ``enough`` of the indexed ``rows``."""
    middle = books[0].shape[1]
    for first, second in zip(distances(vectors[:, :middle], books[0]), distances(vectors[:, middle:], books[1])):
        seen, chosen = 0, []
        for cell in traverse(first, second):
            if seen >= enough:
                break
            if rows[cell]:
                chosen.append(cell)
                seen += rows[cell]
        yield chosen


def share_to_visit(sample: np.ndarray, books: tuple[np.ndarray, np.ndarray], k: int) -> float:
    """Share of all rows that queries must visit to find ``TARGET_RECALL`` of their ``k`` nearest."""
    cells = cells_of(sample, books)
    rows = np.bincount(cells, minlength=len(books[0]) * len(books[1]))
    trials = sample[:: max(1, len(sample) // TRIALS)]
    needed = []
    for vector, order in zip(trials, cells_to_visit(trials, books, rows, np.inf)):
        seen = np.zeros(len(rows))
        seen[order] = np.cumsum(rows[order])
        best = np.argsort(-(sample @ vector), kind="stable")[:k + 1]
        needed.extend(seen[cells[best]])
    return float(np.quantile(needed, TARGET_RECALL)) / len(sample)


def usable(vector: Column) -> Column:
    """Whether a vector can take part: finite components throughout, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, vector_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each row that ``is_query`` holds for.

    Nearness is the inner product in double precision; ties go to the
    smaller id. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``. The index is approximate; how much of it a query visits is
    set from a sample so that about ``TARGET_RECALL`` of the true
    neighbours are found. Data without structure needs a large share.

    Null or zero vectors, vectors with a null or non-finite component, rows
    without an id and vectors of another length than most take no part. Of
    rows with the same id the one with the smallest vector counts. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vector_id).alias("id"), F.col(vector).cast("array<double>").alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("query")) \
        .where(F.col("id").isNotNull() & usable(F.col("v")))
    rows = materialize(rows.groupBy("id").agg(F.min("v").alias("v"), F.max("query").alias("query")), "vectors")
    out = "query_id long, rank int, vec_id long, score double"
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], out)
    rows = rows.where(F.size("v") == common["n"])
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").collect()])
    middle = (common["n"] + 1) // 2
    books = fit_centroids(sample[:, :middle], CENTROIDS), fit_centroids(sample[:, middle:], CENTROIDS)
    share = share_to_visit(sample, books, k)

    # More than k copies of one vector cannot all be among the k nearest
    # besides the query itself: the k + 1 smallest ids stand for them.
    copies = Window.partitionBy("v").orderBy("id")

    @F.pandas_udf("int")
    def cell(values: pd.Series) -> pd.Series:
        return pd.Series(cells_of(np.stack(values.to_numpy()), books).astype(np.int32))

    indexed = materialize(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                          .select("id", "v", cell("v").alias("cell")), "index")
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for number, count in indexed.groupBy("cell").count().collect():
        sizes[number] = count
    enough = max(share * sizes.sum(), 4 * k)
    # Neighbouring cells share a shard; a cell larger than that has several.
    parts = np.maximum(1, -(-sizes // SHARD_ROWS))
    shard = np.cumsum(sizes) // SHARD_ROWS + np.cumsum(parts - 1) - (parts - 1)
    groups = max(1, rows.where("query").count() // QUERIES_TOGETHER)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for at, cells in enumerate(cells_to_visit(np.stack(batch["v"].to_numpy()), books, sizes, enough)):
                by_shard: dict[int, list[int]] = {}
                for c in cells:
                    for part in range(parts[c]):
                        by_shard.setdefault(int(shard[c]) + part, []).append(c)
                found.extend((at, number, own) for number, own in by_shard.items())
            at = [f[0] for f in found]
            yield pd.DataFrame({"shard": [f[1] for f in found], "part": batch["id"].to_numpy()[at] % groups,
                                "id": batch["id"].to_numpy()[at], "v": batch["v"].to_numpy()[at],
                                "cells": [f[2] for f in found]})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = batch["cell"].to_numpy()
            number = shard[cells] + batch["id"].to_numpy() % parts[cells]
            yield pd.DataFrame({"shard": number, "id": batch["id"], "v": batch["v"], "cell": cells})

    def search(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(members):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        members = members.sort_values(["cell", "id"])
        ids, cells, data = members["id"].to_numpy(), members["cell"].to_numpy(), np.stack(members["v"].to_numpy())
        found = []
        for start in range(0, len(queries), 128):
            some = queries.iloc[start:start + 128]
            scores = np.stack(some["v"].to_numpy()) @ data.T
            own = np.zeros((len(some), len(sizes)), bool)
            for at, visited in enumerate(some["cells"]):
                own[at, visited] = True
            scores[~own[:, cells] | (some["id"].to_numpy()[:, None] == ids)] = -np.inf
            least = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
            q, m = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            found.append(pd.DataFrame({"query_id": some["id"].to_numpy()[q], "vec_id": ids[m], "score": scores[q, m]}))
        return pd.concat(found)

    routed = rows.where("query").select("id", "v") \
        .mapInPandas(visits, "shard long, part long, id long, v array<double>, cells array<int>")
    held = indexed.mapInPandas(place, "shard long, id long, v array<double>, cell int") \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    pairs = routed.groupBy("shard", "part").cogroup(held.groupBy("shard", "part")) \
        .applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
