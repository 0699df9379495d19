"""Drawing documents that resemble a target corpus, by importance resampling.

A document's features are its words and pairs of neighbouring words, hashed
into buckets. A bucket that is more common in the target than in the documents
gains, and a document's weight is the mean gain of its features. Random noise
that depends only on the document's id turns the weights into a draw without
replacement: the documents with the highest sums are taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from ..session import materialize

BUCKETS = 10_000
LONGEST_FEATURE = 2
# Documents with fewer words are never drawn.
FEWEST_WORDS = 20
# Words are runs of ASCII digits, lower-case letters and all other than ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Rows whose features are held at once.
ROWS = 256


def text_buckets(text: str, splitter: Split, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of every run of 1 to ``longest`` of them."""
    lowered = text.encode().lower()  # lowers ASCII letters only
    split = PreTokenizedString(lowered.decode())
    splitter.pre_tokenize(split)
    words = [lowered[start:end] for _, (start, end), _ in split.get_splits("original", "byte")]
    windows = list(map(crc32, words))
    found = [windows]
    for size in range(1, longest):
        # The hash of a window is carried on by a space and the next word.
        windows = list(map(crc32, words[size:], map(crc32, repeat(b" "), windows)))
        found.append(windows)
    return len(words), (np.concatenate([np.array(part, np.int64) for part in found]) % buckets).astype(np.int32)


def feature_buckets(docs: DataFrame, text: str = "text", longest: int = LONGEST_FEATURE,
                    buckets: int = BUCKETS, doc_id: str | None = None) -> DataFrame:
    """Number of words and feature buckets of every row, with its id as ``doc_id`` if asked for."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Split(Regex(WORD), "removed", invert=True)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                found = [text_buckets(content or "", splitter, longest, buckets) for content in part["text"].to_pylist()]
                edges = np.cumsum([0, *(len(own) for _, own in found)])
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), np.concatenate([own for _, own in found]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([n for n, _ in found], pa.int64()), lists],
                                                 ["doc_id", "n_words", "buckets"])

    name = F.col(doc_id) if doc_id else F.lit(0)
    rows = docs.select(name.alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {rows.dtypes[0][1]}, n_words long, buckets array<int>")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall in each bucket."""
    counts = np.zeros(buckets, np.int64)
    for bucket, times in features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = times
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """A thousand times the logarithm of how much more common each bucket is in the target, one added to each count."""
    own, wanted = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return [math.floor(1000 * math.log((t + 1) * own / ((s + 1) * wanted)))
            for s, t in zip(source.tolist(), target.tolist())]


def noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel value that depends only on the seed and the document's id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / F.lit(2.0 ** 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, fewest_words: int = FEWEST_WORDS,
             doc_id: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with enough words, those most like ``target`` more often.

    Returns every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (from 1, null if not drawn); of equal scores the smaller id comes
    first, a null id before all. A null or empty text has no features and
    weight 0. With an empty target the weights tell rare features from common
    ones. Only one count per bucket and per score reaches one place.
    """
    features = materialize(feature_buckets(docs, text, doc_id=doc_id), "features")
    wanted = feature_buckets(target, target_text)
    gains = docs.sparkSession.sparkContext.broadcast(
        np.array(bucket_gains(bucket_counts(features), bucket_counts(wanted)), np.int64))

    @F.pandas_udf("long")
    def mean_gain(rows: pd.Series) -> pd.Series:
        return pd.Series([int(gains.value[row].sum()) // len(row) if len(row) else 0 for row in rows], dtype="int64")

    scored = features.select("doc_id", F.size("buckets").cast("long").alias("n_features"),
                             (F.col("n_words") >= fewest_words).alias("eligible"), mean_gain("buckets").alias("weight"))
    scored = materialize(scored.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "scores")

    # Scores are whole numbers within a narrow range, so counts per score tell where each score's ranks start.
    per_score = scored.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("rows"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    total = scored.where("eligible").count()
    before = per_score.select("score", F.coalesce(F.sum("rows").over(higher), F.lit(0)).alias("before"))
    within = Window.partitionBy("score", "eligible").orderBy("doc_id")
    rank = F.col("before") + F.row_number().over(within)
    return scored.join(before, "score", "left") \
        .withColumn("rank", F.when(F.col("eligible"), rank)) \
        .withColumn("rank", F.when(F.col("rank") <= percent * total // 100, F.col("rank"))) \
        .select("doc_id", "n_features", "weight", "score", "rank")
