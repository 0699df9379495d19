"""Recency, frequency and spend per customer, kept current while sales arrive.

Sales are read as a stream that remembers which it has seen, so a repeat in
the same or a later batch counts once and a run reads only files that came
since the last one. Every batch is summed per customer and folded into the
stored table, which is published as a snapshot named after the batch. A batch
that is replayed after a stop finds its own snapshot and adds nothing.
Recency is not stored: it depends only on the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.refresh import fold, sales_totals, with_recency
from ..sources.sinks import current_snapshot, publish_snapshot, read_current
from ..sources.tables import SCHEMAS
from .common import run_available

TABLE = "rfm_totals"


def fold_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Fold one batch of new sales into the table under ``store``, unless it already holds it."""
    spark = batch.sparkSession
    last = current_snapshot(spark, store)
    if last is not None and int(last.removeprefix("batch-")) >= batch_id:
        return
    totals = sales_totals(batch)
    if last is not None:
        totals = fold(read_current(spark, store, TABLE), totals)
    publish_snapshot(store, {TABLE: totals}, f"batch-{batch_id}")


def rfm_stream(spark: SparkSession, sales_source: str, store: str, checkpoint_dir: str, files_per_batch: int = 1000) -> None:
    """Fold all sales files that are new since the last run into the table under ``store``."""
    sales = (spark.readStream.schema(SCHEMAS["pos_transactions"]).option("maxFilesPerTrigger", files_per_batch)
             .parquet(sales_source)
             .select("transaction_id", "customer_id", "total_amount", "created_at")
             .where("customer_id is not null and created_at is not null")
             .dropDuplicates(["transaction_id"]))
    run_available(sales.writeStream.foreachBatch(lambda batch, number: fold_batch(batch, number, store)), checkpoint_dir)


def current_rfm(spark: SparkSession, store: str, as_of) -> DataFrame:
    """The stored table with recency measured at ``as_of``."""
    return with_recency(read_current(spark, store, TABLE), as_of)
