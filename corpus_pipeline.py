"""From raw documents to packed training sequences, stage by stage.

Every stage is a function of ``(spark, docs, tables_dir)``. ``docs`` is what
the stage before it kept; all stages but the last return the same columns.
``tables_dir`` also holds the labels and the benchmark. Stages accept empty
tables, null ids and texts, repeated rows and further columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoflow.llm.benchmark_overlap import benchmark_overlap
from tokoflow.llm.jobs import QUALITY_THRESHOLD, table, training_rows, vocabulary_path
from tokoflow.llm.line_templates import drop_recurring_lines
from tokoflow.llm.packing import pack_documents
from tokoflow.llm.quality import quality_score, train_quality
from tokoflow.llm.simhash import near_duplicate_groups
from tokoflow.session import materialize


def with_keys(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """``docs`` with two hashes of the whole row, and their names, which no column has yet.

    They tell rows apart where ids are missing or repeated.
    """
    stem = "_row"
    while any(column.lower().startswith(stem) for column in docs.columns):
        stem = "_" + stem
    keys = [f"{stem}_1", f"{stem}_2"]
    return docs.withColumns({key: F.xxhash64(F.lit(key), *docs.columns) for key in keys}), keys


def drop_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    model = train_quality(training_rows(docs, table(spark, tables_dir, "labels")), key=F.col("text_key"))
    return docs.where(quality_score(model, F.col("text"), spark) >= QUALITY_THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that recur across documents out of all but the first; no document goes."""
    keyed, keys = with_keys(docs)
    kept = drop_recurring_lines(keyed, ["doc_id", *keys]).drop(*keys)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    keyed, keys = with_keys(docs)
    groups = near_duplicate_groups(keyed, ["doc_id", *keys])
    first = groups.where(" and ".join(f"{key} = group.{key}" for key in keys)).select(*keys)
    return keyed.join(first, keys, "left_semi").dropDuplicates(keys).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed, keys = with_keys(docs)
    found = benchmark_overlap(keyed, table(spark, tables_dir, "benchmark"), doc_id=keys[0])
    return keyed.join(found.where("n_hit > 0").select(keys[0]), keys[0], "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality classifier", drop_junk),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
