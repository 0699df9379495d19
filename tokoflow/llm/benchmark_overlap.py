"""Benchmark passages inside training documents, found by winnowing.

Every text is reduced to the smallest hash of each run of ``RUN`` word
5-grams. Two texts that share ten words in a row share such a run and so
its smallest hash; equal hashes are then extended to full windows of words,
which are compared as text. All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5
RUN = WINDOW_WORDS - GRAM_WORDS + 1

# Everything but digits, letters and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATORS), "")


def grams(hashes: str, size: int) -> Column:
    """Hashes of all runs of ``size`` neighbouring elements of an array column."""
    last = F.size(hashes) - size
    found = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                        lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(size)]))
    return F.when(last >= 0, found).otherwise(F.array().cast("array<bigint>"))


def hashed(texts: DataFrame, *keep: str) -> DataFrame:
    """``keep``, the ``words`` of column ``text`` and one hash per word, ignoring case."""
    return texts.select(*keep, words(F.col("text")).alias("words")) \
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(F.lower(w))))


def gram_size(window: int) -> int:
    """Words under one fingerprint of windows of this size."""
    return GRAM_WORDS if window == WINDOW_WORDS else window


def fingerprints(texts: DataFrame, sizes: list[int], *keep: str) -> DataFrame:
    """One row per text and distinct fingerprint for windows of any of ``sizes`` words.

    Full windows are winnowed; a shorter window, the whole of a short
    benchmark item, is its own fingerprint.
    """
    last = F.size(f"_{WINDOW_WORDS}") - RUN
    lowest = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                         lambda i: F.least(*[F.get(f"_{WINDOW_WORDS}", i + j) for j in range(RUN)]))
    # The length is tested inside the column: a filter would be pushed down and
    # repeat the whole expression for every element.
    lowest = F.when(last >= 0, lowest).otherwise(F.array().cast("array<bigint>"))
    return texts.select(*keep, *[grams("hashes", gram_size(n)).alias(f"_{n}") for n in sizes]) \
        .select(*keep, F.explode(F.array_distinct(F.concat(
            *[lowest if n == WINDOW_WORDS else F.col(f"_{n}") for n in sizes]))).alias("gram"))


def windows_at(size: int) -> Column:
    """Start and size of the windows of ``size`` words around each fingerprint in column ``matched``."""
    gram = gram_size(size)
    known = F.filter(F.sequence(F.lit(0), F.greatest(F.size(f"_{size}") - 1, F.lit(0))),
                     lambda i: F.array_contains("matched", F.get(f"_{size}", i)) & (F.size("words") >= size))
    starts = F.array_distinct(F.flatten(F.transform(known, lambda i: F.sequence(
        F.greatest(i - (size - gram), F.lit(0)), F.least(i, F.size("words") - size)))))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(size).alias("size")))


def window_text(start: Column, size: Column) -> Column:
    return F.translate(F.array_join(F.slice("words", start + 1, size), " "), UPPER, LOWER)


def benchmark_overlap(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    A passage is ten consecutive words of an item, or the whole of an item
    with fewer; only ASCII letters are compared without case. Returns one row per document with its
    id, ``n_words``, ``n_hit`` (words inside any passage) and ``items`` (the
    ids, as sorted strings, of the items with a passage in the document).

    A null text has no words and an item without words matches nothing. An
    item without an id still marks words but is not listed. Repeated rows of
    a document each get their result, and documents that share an id are
    told apart by their text.
    """
    key = ["_id", "_text"]
    source = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .withColumn("_text", F.xxhash64("text"))
    wanted = hashed(items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")), "item") \
        .where(F.size("words") > 0)
    wanted = wanted.withColumn("size", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    # At most ten different sizes, however many items there are.
    sizes = sorted(r[0] for r in wanted.select("size").distinct().collect())
    totals = source.select(*key, F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"))
    if not sizes:
        return totals.select(F.col("_id").alias(doc_id), "n_words", F.lit(0).cast("long").alias("n_hit"),
                             F.array().cast("array<string>").alias("items"))
    marks = reduce(DataFrame.unionByName, [fingerprints(wanted.where(F.col("size") == n), [n]) for n in sizes]).distinct()
    # Stored, the few matches have a known size: if it is small, they go to the texts and not the texts to them.
    matched = materialize(fingerprints(hashed(source, *key), sizes, *key).join(marks, "gram", "left_semi")
                          .groupBy(*key).agg(F.collect_set("gram").alias("matched")), "matched")
    near = source.alias("d").join(matched.alias("m"), F.col("d._id").eqNullSafe(F.col("m._id"))
                                  & (F.col("d._text") == F.col("m._text"))) \
        .select("d._id", "d._text", "d.text", "m.matched")
    found = hashed(near, *key, "matched") \
        .select(*key, "words", "matched", *[grams("hashes", gram_size(n)).alias(f"_{n}") for n in sizes]) \
        .select(*key, "words", F.explode(F.concat(*[windows_at(n) for n in sizes])).alias("at")) \
        .select(*key, "at.*", window_text(F.col("at.start"), F.col("at.size")).alias("passage"))
    passages = wanted.select("item", "words", "size", F.explode(
        F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("start")) \
        .groupBy(window_text(F.col("start"), F.col("size")).alias("passage")).agg(F.collect_set("item").alias("items"))
    hits = materialize(found.join(passages, "passage").select(*key, "start", "size", "items"), "passages")
    covered = hits.select(*key, F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("at")) \
        .distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("n_hit"))
    listed = hits.select(*key, F.explode_outer("items").alias("item")).distinct() \
        .groupBy(*key).agg(F.array_sort(F.collect_set("item")).alias("items"))
    for part in (covered, listed):
        part = part.withColumnsRenamed({"_id": "_id2", "_text": "_text2"})
        totals = totals.join(part, F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_text") == F.col("_text2")), "left") \
            .drop("_id2", "_text2")
    return totals.select(F.col("_id").alias(doc_id), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"))
