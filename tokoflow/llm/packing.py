"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# How a text is cut into pieces before byte pairs are merged; the pattern
# belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Strings in a text that stand for one token of the vocabulary.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# Fillings tried for one largest piece before the best one so far is taken.
SEARCH_STEPS = 3_000
# Pieces of one length numbered by one task.
NUMBERED_TOGETHER = 100_000

PIECES = "piece int, start long, length long, ids_crc32 long"


def load_encoder(path: str) -> tiktoken.Encoding:
    """A byte-pair encoder from a rank file (one base64 token and its id per line)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def tokenized_pieces(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                     capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT,
                     keep_ids: bool = True) -> DataFrame:
    """Documents as token pieces no longer than ``capacity``.

    Every document is its tokens and ``end_id``. Longer documents are cut
    into pieces of exactly ``capacity``, but for a shorter first piece, so a
    document adds at most one piece that has to share a sequence. Returns
    the document's id, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit integers) and, with ``keep_ids``, the ``ids`` themselves. A null
    text is an empty document: one piece holding only ``end_id``.
    """
    kind = dict(docs.dtypes)[doc_id]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for batch in batches:
            rows: list[list] = [[], [], [], [], [], []]
            for at, content in enumerate(batch.column(1).to_pylist()):
                ids = np.array([*encoder.encode(content or "", allowed_special="all"), end_id], "<u4")
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                    own = ids[start:stop]
                    for column, value in zip(rows, (at, piece, start, stop - start, zlib.crc32(own.tobytes()),
                                                    own if keep_ids else None)):
                        column.append(value)
            columns = [batch.column(0).take(pa.array(rows[0], pa.int32())), pa.array(rows[1], pa.int32()),
                       *[pa.array(c, pa.int64()) for c in rows[2:5]]]
            if keep_ids:
                columns.append(pa.array(rows[5], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=[doc_id, "piece", "start", "length", "ids_crc32",
                                                             "ids"][:len(columns)])

    return docs.select(doc_id, text).mapInArrow(
        cut, f"`{doc_id}` {kind}, {PIECES}" + ", ids array<int>" * keep_ids)


def best_filling(room: int, counts: np.ndarray, steps: int = SEARCH_STEPS) -> list[int]:
    """Lengths, longest first, that fill ``room`` as far as the search gets.

    Branch and bound over the lengths in stock. Taking the longest lengths
    first meets a filling before those it dominates (any whose parts could be
    swapped for one longer piece) and makes the first way down the best-fit
    choice, the first incumbent. A branch is cut when even all of its stock
    would leave at least the incumbent's waste; a filling without waste ends
    the search.
    """
    lengths = np.flatnonzero(counts).tolist()
    stock = np.cumsum(np.arange(len(counts)) * counts)[lengths].tolist()
    left = {length: int(counts[length]) for length in lengths}
    best: list[int] = []
    waste, chosen = room, []

    def descend(rest: int, longest: int) -> None:
        nonlocal best, waste, steps
        if rest < waste:
            best, waste = list(chosen), rest
        for at in range(bisect_right(lengths, min(rest, longest)) - 1, -1, -1):
            if rest - stock[at] >= waste or steps <= 0 or not waste:
                return
            steps -= 1
            length = lengths[at]
            if left[length]:
                left[length] -= 1
                chosen.append(length)
                descend(rest - length, length)
                chosen.pop()
                left[length] += 1

    descend(room, room)
    return best


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first, pieces, sequence, offset)``.

    ``counts[n]`` is the number of pieces of length n. Bins are completed
    around the longest piece left; a filling is used as often as the stock
    allows, so the plan's size depends on the number of lengths and not on
    the number of pieces. Piece number ``first + i`` of a length lies in
    sequence ``sequence + i`` at ``offset``.
    """
    counts, used, plan, sequence = counts.astype(np.int64), np.zeros(len(counts), np.int64), [], 0
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        bin_ = [longest, *best_filling(capacity - longest, counts)]
        counts[longest] += 1
        need = np.bincount(bin_, minlength=len(counts))
        times = int((counts[need > 0] // need[need > 0]).min())
        offset = 0
        for length in bin_:
            plan.append((length, int(used[length]), times, sequence, offset))
            used[length] += times
            counts[length] -= times
            offset += length
        sequence += times
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces so that few sequences are used.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; it is read more
    than once and must not change in between. Only the number of pieces per
    length reaches the driver. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    salts = max(1, pieces.count() // NUMBERED_TOGETHER)
    others = [c for c, kind in pieces.dtypes if c != "length" and not kind.startswith(("array", "map"))]
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*others), F.lit(salts)))
    sizes = materialize(salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_rows")), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, rows in sizes.groupBy("length").agg(F.sum("_rows")).collect():
        counts[length] = rows
    plan = spark.createDataFrame(plan_sequences(counts, capacity) or [],
                                 "length long, _first long, _times long, _sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "_salt", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_salt").orderBy(*others)
    numbered = salted.withColumn("_at", F.row_number().over(within) - 1).join(before, ["length", "_salt"]) \
        .withColumn("_at", F.col("_at") + F.col("_before"))
    # The plan has a few rows for each of at most `capacity` lengths.
    placed = numbered.join(F.broadcast(plan), "length") \
        .where("_at >= _first and _at < _first + _times") \
        .withColumn("sequence_id", F.col("_sequence") + F.col("_at") - F.col("_first"))
    return placed.select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT, keep_ids: bool = True) -> DataFrame:
    """Tokenise documents and pack them; see ``tokenized_pieces`` and ``pack_pieces``."""
    pieces = materialize(tokenized_pieces(docs, vocabulary, doc_id, text, capacity, end_id, keep_ids), "pieces")
    return pack_pieces(pieces, capacity)
