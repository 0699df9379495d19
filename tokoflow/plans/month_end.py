"""Closing a month: settle waiting carts, add them to the history, segment everybody anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checkout, segmentation
from ..session import materialize, new_run_dir
from ..sources.sinks import publish_snapshot, read_current
from ..sources.tables import Tables

MONTH_END = "2026-01-01 00:00:00"
RESULT = {"customer_id": "bigint", "segment_id": "bigint", "segment_name": "string", "cluster_rank": "int",
          "recency": "bigint", "frequency": "bigint", "monetary": "decimal(33,2)", "new_sales": "bigint"}


def month_end(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=MONTH_END, k: int = 3) -> DataFrame:
    """Close the month and return every customer's new segment and number of new sales.

    Carts are settled with the memberships stored so far. Their sales, dated
    when the carts arrived, get ids above all stored ones. New sales and lines,
    stock, refused carts, memberships and segments are published as one
    snapshot. With fewer than ``k`` buyers the sales are still recorded, but
    memberships stay and the result is empty.
    """
    t = Tables(spark, tables_dir)
    done = checkout.checkout(t.carts, t.customers, t.products, t.segment_memberships, t.promotions)
    top = t.pos_transactions.agg(F.max("transaction_id")).first()[0] or 0
    new_id = (F.col("transaction_id") + top + 1).alias("transaction_id")
    arrived = checkout.distinct_carts(t.carts).select(F.col("cart_id").alias("transaction_id"), "received_at")
    sales = materialize(done["sales"].drop("created_at").join(arrived.hint("merge"), "transaction_id")
                        .withColumnRenamed("received_at", "created_at").withColumn("transaction_id", new_id), "new_sales")
    tables = {"pos_transactions": sales,
              "transaction_items": done["items"].withColumn("transaction_id", new_id),
              "product_stock": done["stock"],
              "rejected_carts": done["decisions"].where("status = 'rejected'").select("cart_id", "reason")}

    columns = ["transaction_id", "customer_id", "total_amount", "created_at"]
    scaled = segmentation.scaled_buyers(t.pos_transactions.select(columns).unionByName(sales.select(columns)), t.customers, as_of)
    result = spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in RESULT.items()))
    if scaled.count() >= k:
        assigned = segmentation.assign_segments(t.customers, t.customer_segments, segmentation.cluster_buyers(scaled, k), k, as_of)
        counts = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("new_sales"))
        result = assigned.result.join(counts.hint("merge"), "customer_id", "left").fillna(0, ["new_sales"]) \
            .select(*[F.col(name).cast(kind) for name, kind in RESULT.items()])
        tables |= {"segment_memberships": assigned.memberships, "customer_segments": assigned.segments}
    out_dir = out_dir or new_run_dir(spark, "month_end")
    publish_snapshot(out_dir, tables | {"segment_assignment": result})
    return read_current(spark, out_dir, "segment_assignment")
