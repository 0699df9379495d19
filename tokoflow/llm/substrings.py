"""Removal of word passages that an earlier document already has.

Anchors are short runs of words, hashed only at positions that lie in a
difference cover modulo seven. For any two positions the cover holds a
common shift below seven, so two equal passages of thirteen words always
share an anchor at the same place in both. Shared anchors are then extended:
only the full windows around them are hashed and looked up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .repeats import LAST, Hashes, answered, ask, grouped, packed, unpacked, QUESTION

WINDOW_WORDS = 13
# Differences of {0, 1, 3} give every remainder modulo 7.
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1


class Words:
    """The words of one document as byte ranges of a line with single spaces."""

    def __init__(self, text: bytes):
        self.words = text.split()
        lengths = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.hashes = Hashes(b" ".join(self.words))

    def runs(self, at: np.ndarray, size: int) -> np.ndarray:
        return self.hashes(self.starts[at], self.ends[at + size - 1])

    def anchors(self) -> np.ndarray:
        last = np.arange(max(0, len(self.words) - ANCHOR_WORDS + 1))
        return last[np.isin(last % PERIOD, COVER)]


def distinct(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of all parts, and which of them are in more than one part."""
    values, times = np.unique(np.concatenate([np.unique(p) for p in parts]), return_counts=True)
    return values, times > 1


def anchor_hashes(docs: list[Words]) -> list[np.ndarray]:
    return [d.runs(d.anchors(), ANCHOR_WORDS) for d in docs]


def shared_windows(docs: list[Words], answers: pd.DataFrame, buckets: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Starts and hashes of the full windows of each document that hold a shared anchor."""
    anchors = anchor_hashes(docs)
    known, inside = distinct(anchors)
    shared = inside | unpacked(answers, 0, known, buckets)
    starts, hashes = [], []
    for doc, own in zip(docs, anchors):
        marked = np.zeros(len(doc.words) + 1, np.int64)
        marked[doc.anchors()[shared[np.searchsorted(known, own)]] + 1] = 1
        before = np.cumsum(marked)
        at = np.arange(max(0, len(doc.words) - WINDOW_WORDS + 1))
        starts.append(at[before[at + PERIOD] > before[at]])
        hashes.append(doc.runs(starts[-1], WINDOW_WORDS))
    return starts, hashes


def first_places(hashes: list[np.ndarray], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all documents, sorted, and the smallest order of a document with each."""
    every = np.concatenate(hashes)
    values, number = np.unique(every, return_inverse=True)
    firsts = np.full(len(values), LAST)
    np.minimum.at(firsts, number, np.repeat(order, [len(h) for h in hashes]))
    return values, firsts


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the words of passages that a smaller ``doc_id`` has too.

    A word goes if it lies in a window of thirteen consecutive words that
    also starts in a document with a smaller id; all windows are judged on
    the input. Words are runs without ASCII white space and are compared as
    they are. Returns the id, ``n_words``, ``n_removed`` and ``kept``: the
    remaining words joined by single spaces.

    A null text has no words. Documents without an id come after all others;
    documents with the same id, repeated rows included, do not take words
    from each other. Windows are compared by 64-bit hashes.
    """
    rows, groups = grouped(docs, doc_id, text)

    def order_of(group: pd.DataFrame) -> np.ndarray:
        return group["id"].astype("Int64").fillna(LAST).to_numpy(np.int64)

    def ask_anchors(group: pd.DataFrame) -> pd.DataFrame:
        return packed(distinct(anchor_hashes([Words(t) for t in group["text"]]))[0], int(group["group"].iloc[0]), groups)

    def ask_windows(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(group):
            return packed(np.empty(0, np.uint64), 0, groups)
        _, hashes = shared_windows([Words(t) for t in group["text"]], answers, groups)
        values, firsts = first_places(hashes, order_of(group))
        return packed(values, int(group["group"].iloc[0]), groups, firsts)

    def remove(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = [Words(t) for t in group["text"]]
        if not found:
            return pd.DataFrame({"id": [], "n_words": [], "n_removed": [], "kept": []})
        starts, hashes = shared_windows(found, answers, groups)
        order = order_of(group)
        values, firsts = first_places(hashes, order)
        firsts = np.where(unpacked(answers, 1, values, groups), -LAST - 1, firsts)
        removed, kept = [], []
        for doc, at, own, place in zip(found, starts, hashes, order):
            repeated = at[firsts[np.searchsorted(values, own)] < place]
            edge = np.zeros(len(doc.words) + 1, np.int64)
            edge[repeated] += 1
            edge[repeated + WINDOW_WORDS] -= 1
            gone = np.cumsum(edge)[:-1] > 0
            removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(doc.words, gone.tolist()) if not g]).decode())
        return pd.DataFrame({"id": group["id"].astype("Int64"), "n_words": [len(d.words) for d in found],
                             "n_removed": removed, "kept": kept})

    anchors = ask(rows, ask_anchors, 0)
    windows = answered(rows.groupBy("group").cogroup(anchors.groupBy("group")).applyInPandas(ask_windows, QUESTION), 1)
    return rows.groupBy("group").cogroup(anchors.unionByName(windows).groupBy("group")) \
        .applyInPandas(remove, "id long, n_words long, n_removed long, kept string") \
        .withColumnRenamed("id", doc_id)
