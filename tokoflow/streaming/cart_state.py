"""Live cart contents from till scans arriving as a stream.

Scan events are deduplicated on (cart_id, scan_seq) in the stream's state
store, so an event repeated in the same or any later batch counts once and
an event arriving after later-numbered ones still counts. Net quantities
per (cart, product) are kept in a streaming aggregation; each batch writes
the lines it changed, and the current cart lines are the latest row per
line with a positive quantity. Progress and state live in the checkpoint,
so a stopped stream resumes without counting anything twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import SCHEMAS
from .common import latest_rows, run_available, write_batch


def cart_lines_stream(spark: SparkSession, scans_source: str, output_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1):
    """Process all scan files available now (``files_per_batch`` per micro-batch)."""
    events = (spark.readStream.schema(SCHEMAS["scans"])
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(scans_source))
    lines = (events.dropDuplicates(["cart_id", "scan_seq"])
             .groupBy("cart_id", "product_id")
             .agg(F.sum("quantity_change").cast("bigint").alias("quantity")))
    path = os.path.join(output_dir, "cart_line_changes")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return run_available(lines.writeStream.outputMode("update").foreachBatch(publish), checkpoint_dir)


def current_cart_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Cart lines now: the latest quantity per (cart, product), kept when above 0."""
    return (latest_rows(spark, os.path.join(output_dir, "cart_line_changes"), ["cart_id", "product_id"])
            .where(F.col("quantity") > 0)
            .select("cart_id", "product_id", "quantity"))
