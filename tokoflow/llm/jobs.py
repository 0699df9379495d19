"""Corpus jobs of ``(spark, tables_dir)``: read the tables, apply one operator with its usual parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .benchmark_overlap import benchmark_overlap
from .language import predict_language, train_language_model
from .line_templates import drop_recurring_lines
from .neighbours import nearest_neighbours
from .packing import pack_documents
from .periodic_runs import repeated_words
from .quality import quality_score, train_quality
from .repeated_strings import drop_repeated_strings
from .simhash import near_duplicate_groups
from .substrings import drop_repeated_passages
from .target_resampling import resample
from .token_codec import encode_documents
from .toxicity import toxicity_score, train_toxicity

VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
# A document scoring below this is taken for junk.
QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> F.Column:
    """Fold of a document by its id; a fixed fold is held out of training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents outside fold 0 of 5 with their labels, if they have any.

    ``text_key`` is hashed before the join, so that choosing texts by it moves no texts.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return docs.where(fold(5) != 0).select("doc_id", "text", F.xxhash64("text").alias("text_key")) \
        .join(marks, "doc_id", "left")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = table(spark, tables_dir, "documents")
    model = train_quality(training_rows(docs, table(spark, tables_dir, "labels")), key=F.col("text_key"))
    return docs.select("doc_id", (fold(5) == 0).alias("held_out"), quality_score(model, F.col("text"), spark).alias("score")) \
        .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; from 0.5 on it is taken for toxic."""
    docs = table(spark, tables_dir, "documents")
    model = train_toxicity(training_rows(docs, table(spark, tables_dir, "labels")), key=F.col("text_key"))
    return docs.select("doc_id", (fold(5) == 0).alias("held_out"), toxicity_score(model, F.col("text"), spark).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones outside fold 2 of 4."""
    docs = table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(fold(4) != 2))
    return docs.select("doc_id", (fold(4) == 2).alias("held_out"),
                       predict_language(model, F.col("text"), spark).alias("found")) \
        .select("doc_id", "held_out", "found.lang_pred", "found.score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("group.doc_id").alias("component_id"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every token piece of every document in training sequences of 1024 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), vocabulary_path(tokenizer_dir), keep_ids=False)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words that lie in passages of benchmark items."""
    found = benchmark_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    return nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents, first occurrences aside."""
    return drop_recurring_lines(table(spark, tables_dir, "documents"), ["doc_id"])


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document and how many of them lie in passages of documents before it."""
    found = drop_repeated_passages(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document and how many of them lie in 100-byte strings that occur earlier."""
    found = drop_repeated_strings(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: how many, the longest one, and digests of all and of the rest."""
    found = docs.select("doc_id", repeated_words(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: the number of tokens and digests of both."""
    path = vocabulary_path(tokenizer_dir, WORD_VOCABULARY)
    coded = encode_documents(table(spark, tables_dir, "documents"), path)
    return coded.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents drawn for their likeness to the benchmark's texts."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
