"""Finding strings that occur in more than one place, without moving the texts around.

Documents are dealt into groups of a few megabytes. A group sends only the
distinct hashes of its strings, sorted and packed, to buckets by value, and
gets one bit back for each: whether the string is known elsewhere. However
many documents share a string, a group asks for it once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 4 << 20
LAST = np.iinfo(np.int64).max

RANDOM = np.random.default_rng(20_240_229)
BYTE_VALUES = RANDOM.integers(0, 2 ** 64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``length`` of each."""
    if len(_powers[0]) < length:
        size = 1 << length.bit_length()
        for at, base in enumerate((BASE, pow(BASE, -1, 2 ** 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[at] = np.multiply.accumulate(steps)
    return _powers


class Hashes:
    """64-bit hashes of any substrings of one text, from running sums."""

    def __init__(self, text: bytes):
        up, self.down = powers(len(text) + 1)
        values = BYTE_VALUES[np.frombuffer(text, np.uint8)] * up[:len(text)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def grouped(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int]:
    """Rows ``id``, ``text`` (bytes) and ``group``, and the number of groups.

    A null text is an empty one. Which group a row is in depends on the row
    alone, so rows stay together whenever the table is read again.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    groups = max(2, size // GROUP_BYTES)
    return rows.select("id", F.col("text").cast("binary").alias("text"),
                       F.pmod(F.xxhash64("id", "text"), F.lit(groups)).alias("group")), groups


def bucket_edges(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that sorted hashes fall into, and where each one's hashes start, with the end as last edge.

    Only buckets that get a hash are visited, so a group's work follows its
    own text and not the number of groups in the corpus.
    """
    number = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, number[1:] != number[:-1])[:len(number)])
    return number[starts].astype(np.int64), np.append(starts, len(hashes))


def packed(hashes: np.ndarray, group: int, buckets: int, firsts: np.ndarray | None = None) -> pd.DataFrame:
    """A group's question: its sorted distinct hashes by bucket, with the first place of each if it matters."""
    filled, edges = bucket_edges(hashes, buckets)
    rows = [(b, group, hashes[i:j].tobytes(), firsts[i:j].tobytes() if firsts is not None else b"")
            for b, i, j in zip(filled.tolist(), edges, edges[1:])]
    return pd.DataFrame(rows, columns=["bucket", "group", "hashes", "firsts"])


QUESTION = "bucket long, group long, hashes binary, firsts binary"
ANSWER = "group long, kind int, bucket long, bits binary"


def answered(questions: DataFrame, kind: int) -> DataFrame:
    """One bit per hash asked for: whether another group has it, in an earlier place if places were given."""
    def answer(bucket: pd.DataFrame) -> pd.DataFrame:
        sizes = bucket["hashes"].map(len).to_numpy() // 8
        hashes = np.frombuffer(b"".join(bucket["hashes"]), np.uint64)
        firsts = np.frombuffer(b"".join(bucket["firsts"]), np.int64)
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        starts = np.flatnonzero(new)
        number = np.cumsum(new) - 1
        known = np.empty(len(hashes), bool)
        if len(firsts):
            known[order] = np.minimum.reduceat(firsts[order], starts)[number] < firsts[order]
        else:
            known[order] = (np.diff(np.append(starts, len(hashes))) > 1)[number]
        ends = np.cumsum(sizes)
        bits = [np.packbits(known[e - s:e]).tobytes() for s, e in zip(sizes, ends)]
        return pd.DataFrame({"group": bucket["group"], "kind": kind, "bucket": bucket["bucket"], "bits": bits})

    return questions.groupBy("bucket").applyInPandas(answer, ANSWER)


def unpacked(answers: pd.DataFrame, kind: int, hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The answers to ``packed(hashes, ...)`` as one flag per hash."""
    known = np.zeros(len(hashes), bool)
    filled, edges = bucket_edges(hashes, buckets)
    own = answers[answers["kind"] == kind]
    for at, bits in zip(np.searchsorted(filled, own["bucket"].to_numpy(np.int64)), own["bits"]):
        i, j = edges[at], edges[at + 1]
        known[i:j] = np.unpackbits(np.frombuffer(bits, np.uint8), count=j - i)
    return known


def ask(rows: DataFrame, question: Callable[[pd.DataFrame], pd.DataFrame], kind: int) -> DataFrame:
    return answered(rows.groupBy("group").applyInPandas(question, QUESTION), kind)
