"""Checkout run continuously over carts arriving as a stream.

Each micro-batch is settled with the batch checkout, starting from the
stock the last published batch left. Carts the till resends are dropped
by streaming deduplication on ``cart_id`` before they reach a batch. A batch writes its
decisions, sales, sale lines and stock under its own ``batch`` partition
and then appends its id to the publish log; readers only trust published
batches. If the stream stops anywhere, Spark replays the unfinished batch
with the same id and input, which overwrites its own partial output, so
no sale is written twice or lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checkout as ops
from ..session import materialize, path_exists
from ..sources.tables import SCHEMAS
from .common import run_available, write_batch

TABLES = ("decisions", "sales", "items", "stock")


def _last_published(spark: SparkSession, output_dir: str, before: int | None = None) -> int | None:
    """The last published batch; batches are published in order, so all up to it are."""
    path = os.path.join(output_dir, "published")
    if not path_exists(spark, path):
        return None
    ids = spark.read.schema("batch long").json(path)
    if before is not None:
        ids = ids.where(F.col("batch") < before)
    return ids.agg(F.max("batch")).first()[0]


def _published_rows(spark: SparkSession, output_dir: str, table: str) -> DataFrame | None:
    last = _last_published(spark, output_dir)
    if last is None:
        return None
    return spark.read.parquet(os.path.join(output_dir, table)).where(F.col("batch") <= last)


def checkout_stream(spark: SparkSession, carts_source: str, customers: DataFrame, products: DataFrame,
                    memberships: DataFrame, promotions: DataFrame, output_dir: str, checkpoint_dir: str,
                    files_per_batch: int = 1):
    """Settle all cart files available now, ``files_per_batch`` files per micro-batch."""
    # A resent cart is dropped by the stream's own state (cart ids seen in
    # any earlier batch), kept in the checkpoint and partitioned by id.
    carts = (spark.readStream.schema(SCHEMAS["carts"])
             .option("maxFilesPerTrigger", files_per_batch)
             .parquet(carts_source)
             .dropDuplicates(["cart_id"]))

    def settle(fresh: DataFrame, batch_id: int) -> None:
        fresh = materialize(fresh, "fresh_carts")
        earlier = _last_published(spark, output_dir, before=batch_id)
        stock = None
        if earlier is not None:
            stock = (spark.read.parquet(os.path.join(output_dir, "stock"))
                     .where(F.col("batch") == earlier)
                     .select("product_id", F.col("stock_after").cast("int").alias("stock")))
        done = ops.checkout(fresh, customers, products, memberships, promotions, starting_stock=stock)
        for table in TABLES:
            write_batch(done[table], os.path.join(output_dir, table), batch_id)
        spark.createDataFrame([(batch_id,)], "batch long").coalesce(1) \
            .write.mode("append").json(os.path.join(output_dir, "published"))

    return run_available(carts.writeStream.foreachBatch(settle), checkpoint_dir)


def settled_carts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Decisions of every published batch: one row per cart."""
    rows = _published_rows(spark, output_dir, "decisions")
    if rows is None:
        return spark.createDataFrame([], "cart_id long, status string, reason string, gross decimal(22,2), "
                                         "discount decimal(22,2), net decimal(22,2)")
    return rows.drop("batch")


def recorded(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Rows of ``table`` (sales, items, stock) over the published batches."""
    rows = _published_rows(spark, output_dir, table)
    if rows is None:
        raise FileNotFoundError(f"no published batch under {output_dir}")
    return rows
