"""Per-day turnover kept current while sales arrive as a stream.

Two stateful streams read the same sales files, each with its own
checkpoint:

* totals: sales deduplicated on ``transaction_id`` (repeats in the same or
  a later batch count once), then count and net total per day;
* customers: (day, customer) pairs deduplicated, then counted per day,
  which is the number of distinct customers of the day.

Both are ordinary streaming aggregations (partial aggregation before the
shuffle, state in the state store), so a busy day is one state row, not a
gathered group. Each batch writes the days it changed; a late sale simply
changes its own, older day. The current report is the latest row per day
of each stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists
from ..sources.tables import SCHEMAS
from .common import latest_rows, run_available, write_batch


def _sink(path: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return publish


def turnover_stream(spark: SparkSession, sales_source: str, output_dir: str, checkpoint_dir: str,
                    files_per_batch: int = 1) -> None:
    """Process all sales files available now (``files_per_batch`` per micro-batch)."""
    sales = (spark.readStream.schema(SCHEMAS["pos_transactions"])
             .option("maxFilesPerTrigger", files_per_batch)
             .parquet(sales_source)
             .where(F.col("created_at").isNotNull())
             .withColumn("sale_date", F.to_date("created_at")))
    totals = (sales.dropDuplicates(["transaction_id"])
              .groupBy("sale_date")
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.sum("total_amount").cast("decimal(22,2)").alias("net_total")))
    buyers = (sales.where(F.col("customer_id").isNotNull())
              .dropDuplicates(["sale_date", "customer_id"])
              .groupBy("sale_date").agg(F.count(F.lit(1)).alias("customers")))
    run_available(totals.writeStream.outputMode("update")
                  .foreachBatch(_sink(os.path.join(output_dir, "totals"))),
                  os.path.join(checkpoint_dir, "totals"))
    run_available(buyers.writeStream.outputMode("update")
                  .foreachBatch(_sink(os.path.join(output_dir, "customers"))),
                  os.path.join(checkpoint_dir, "customers"))


def current_turnover(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per day: sales count, distinct customers and net total, as of the last batch."""
    totals = latest_rows(spark, os.path.join(output_dir, "totals"), ["sale_date"]).drop("batch")
    path = os.path.join(output_dir, "customers")
    if path_exists(spark, path):
        buyers = latest_rows(spark, path, ["sale_date"]).drop("batch")
        totals = totals.join(buyers, "sale_date", "left")
    else:
        totals = totals.withColumn("customers", F.lit(None).cast("bigint"))
    return totals.select("sale_date", "transactions",
                         F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"), "net_total")
