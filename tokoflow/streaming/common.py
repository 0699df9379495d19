"""Shared pieces of the streaming jobs: per-batch sinks and latest-row views.

Every micro-batch writes its rows under a ``batch`` partition with dynamic
partition overwrite, so when Spark replays a batch after a restart (same
id, same input) the replay replaces exactly what the first attempt wrote.
Readers take, per key, the row of the highest published batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists


def write_batch(df: DataFrame, path: str, batch_id: int, partitions: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``batch=<id>`` (replays overwrite their own)."""
    (df.withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, "batch").parquet(path))


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: str | None = None,
                up_to_batch: int | None = None) -> DataFrame:
    """Per key, the row written by the highest batch (optionally at most ``up_to_batch``)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    rows = reader.parquet(path)
    if up_to_batch is not None:
        rows = rows.where(F.col("batch") <= up_to_batch)
    values = [c for c in rows.columns if c not in keys]
    # max_by combines map-side, so a key changed by every batch is still one
    # small aggregation buffer per task rather than a gathered group.
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def run_available(query_builder, checkpoint_dir: str):
    """Start a stream on everything available now and wait for it to finish."""
    query = query_builder.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
