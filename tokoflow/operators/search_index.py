"""A stored search index of customers that is kept current from changed customers only.

The index is a stack of layers, each published as one snapshot: the first
holds all customers, every later one only those changed since. A layer has
the searchable fields (``entries``), the trigrams in them (``trigrams``, laid
out by trigram so that a search skips the files and row groups of others) and
the customers it speaks for (``changed``), whom older layers no longer show.
A deleted customer is one that a layer speaks for without an entry.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.formatting import dash_if_blank
from ..functions.text import any_contains_ci
from ..session import materialize
from ..sources.sinks import POINTER, publish_snapshot, snapshot_path
from .catalog import GRAM, search_grams, term_keys

FIELDS = ["name", "phone", "email"]


def add_layer(root: str, entries: DataFrame, changed: DataFrame) -> None:
    """Publish a layer with ``entries`` that speaks for all ``customer_id`` in ``changed``."""
    rows = entries.select("customer_id", *FIELDS)
    grams = rows.select("customer_id", F.explode(F.array_distinct(F.concat(
        *[search_grams(F.col(field), GRAM) for field in FIELDS]))).alias("gram"))
    publish_snapshot(root, {"entries": rows, "changed": changed.select("customer_id").distinct(),
                            "trigrams": grams.orderBy("gram", "customer_id")})


def read_index(spark: SparkSession, root: str, table: str, condition: Column | None = None) -> DataFrame:
    """Rows of ``table`` over all layers, each customer as the latest layer that speaks for them has it."""
    layers = spark.read.schema(POINTER).json(os.path.join(root, "CURRENT")).orderBy("number").collect()  # one row a layer

    def stacked(name: str, chosen) -> DataFrame:
        parts = [spark.read.parquet(snapshot_path(root, layer["snapshot"], name))
                 .withColumn("layer", F.lit(layer["number"])) for layer in chosen]
        return reduce(DataFrame.unionByName, parts)

    rows = stacked(table, layers)
    if condition is not None:
        rows = rows.where(condition)
    if len(layers) > 1:   # everybody is in the first layer, so only later ones can replace an entry
        latest = stacked("changed", layers[1:]).groupBy("customer_id").agg(F.max("layer").alias("latest"))
        rows = rows.join(latest, "customer_id", "left").where("latest is null or layer = latest").drop("latest")
    return rows.drop("layer")


def search(spark: SparkSession, root: str, terms: list[str], n: int = 10) -> DataFrame:
    """For each term the first ``n`` customers whose name, phone or e-mail holds it, and the number of all.

    Case is ignored, '%' and '_' are wildcards. Terms with three literal
    characters in a row find their candidates by trigram. Shorter ones match
    a good part of all customers and are looked up in the entries, all in one pass.
    """
    asked = sorted({term for term in terms if term})
    table = spark.createDataFrame([(term,) for term in asked], "term string")
    keys = {r["term"]: r["gram"] for r in term_keys(table).where(F.col("n") == GRAM).collect()}
    entries = read_index(spark, root, "entries")
    holds = {term: any_contains_ci([F.col(field) for field in FIELDS], term) for term in asked}

    def matches(rows: DataFrame, chosen: list[str]) -> DataFrame:
        found = F.array_compact(F.array(*[F.when(holds[term], F.lit(term)) for term in chosen]))
        return rows.select("customer_id", *FIELDS, F.explode(found.cast("array<string>")).alias("term"))

    candidates = read_index(spark, root, "trigrams", F.col("gram").isin(list(keys.values()))).select("customer_id").distinct()
    found = materialize(matches(entries.join(candidates, "customer_id", "left_semi"), list(keys))
                        .unionByName(matches(entries, [term for term in asked if term not in keys])), "found")
    first = Window.partitionBy("term").orderBy(*[F.col(field).asc_nulls_first() for field in FIELDS])
    total = found.groupBy("term").agg(F.count(F.lit(1)).alias("matches"))
    return (found.withColumn("position", F.row_number().over(first)).where(F.col("position") <= n)
            .join(total, "term")
            .select("term", "position", "customer_id", "name", "phone",
                    dash_if_blank(F.col("email")).alias("email"), "matches"))
