"""Scaling, K-Means and silhouette against small hand cases and NumPy."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokoflow.plans import segmentation


def brute_silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    scores = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        scores.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


def plain_sums(x: np.ndarray, y: np.ndarray, codes: np.ndarray, sums: np.ndarray) -> None:
    """Distance sums from the differences in every feature, a few points at a time."""
    for top in range(0, len(x), 32):
        squares = sum((x[top:top + 32, None, j] - y[None, :, j]) ** 2 for j in range(x.shape[1]))
        sums[top:top + 32] += np.add.reduceat(np.sqrt(squares), np.flatnonzero(np.diff(codes, prepend=-1)), axis=1)


def _sales_and_customers(spark, tables_dir):
    from tokoflow.sources.tables import Tables
    t = Tables(spark, tables_dir)
    return t.pos_transactions, t.customers


def _best_plus_plus(x: np.ndarray, k: int, starts: int = 10) -> float:
    """Best inertia of plain k-means++ starts followed by Lloyd steps."""
    rng = np.random.default_rng(42)
    best = np.inf
    for _ in range(starts):
        centers = [x[rng.integers(len(x))]]
        for _ in range(1, k):
            d = np.min([((x - c) ** 2).sum(1) for c in centers], axis=0)
            centers.append(x[rng.choice(len(x), p=d / d.sum())])
        centers = np.array(centers)
        for _ in range(300):
            lab = ((x[:, None, :] - centers[None]) ** 2).sum(-1).argmin(1)
            new = np.array([x[lab == j].mean(0) if (lab == j).any() else centers[j] for j in range(k)])
            if np.allclose(new, centers):
                break
            centers = new
        best = min(best, ((x - centers[lab]) ** 2).sum())
    return best


def test_cluster_means_laws(spark, tables_dir):
    means = segmentation.cluster_means(spark, tables_dir).orderBy("cluster_rank").collect()
    assert [r["cluster_rank"] for r in means] == [0, 1, 2]
    assert all(r["customers"] > 0 for r in means)
    spend = [r["monetary_mean"] for r in means]
    assert spend == sorted(spend, reverse=True) and len(set(spend)) == 3


def smooth_clusters(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Points without repeats in three clusters of unequal width that touch each other."""
    rng = np.random.default_rng(7)
    labels = np.arange(n) % 3
    return rng.normal(size=(n, 3)) * (0.3 + labels[:, None] / 3) + labels[:, None] * [1.5, 0.5, 0], labels
