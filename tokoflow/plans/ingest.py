"""Ingest raw sales into clean, month-partitioned tables with a quarantine.

Both tables are read with their declared schemas and exact repeats are
dropped. A sale is quarantined without a time or with a customer id that
does not exist; a line is quarantined when its sale is missing or
quarantined or its product does not exist. Clean rows are appended,
partitioned by sale month, after an anti-join with what the target
already holds, so running the same input again adds nothing. Refused rows
go to the quarantine with their reason, one ``load`` partition a run.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sales import distinct_sales
from ..session import materialize, new_run_dir
from ..sources.sinks import append_by_month
from ..sources.tables import SCHEMAS, Tables


def classify_sales(tx: DataFrame, items: DataFrame, customers: DataFrame,
                   products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sales, lines) with ``sale_month`` and a quarantine ``reason`` (NULL when clean)."""
    sales = (distinct_sales(tx)
             .join(customers.select("customer_id", F.lit(True).alias("_known")), "customer_id", "left")
             .withColumn("sale_month", F.trunc("created_at", "month"))
             .withColumn("reason", F.when(F.col("created_at").isNull(), F.lit("no_created_at"))
                         .when(F.col("customer_id").isNotNull() & F.col("_known").isNull(),
                               F.lit("unknown_customer")))
             .drop("_known"))
    verdicts = sales.select("transaction_id", "sale_month", F.col("reason").alias("_sale_reason"),
                            F.lit(True).alias("_has_sale"))
    lines = (items.distinct()
             .join(verdicts, "transaction_id", "left")
             .join(products.select("product_id", F.lit(True).alias("_product")), "product_id", "left")
             .withColumn("reason", F.when(F.col("_has_sale").isNull(), F.lit("missing_sale"))
                         .when(F.col("_sale_reason").isNotNull(), F.lit("sale_quarantined"))
                         .when(F.col("_product").isNull(), F.lit("unknown_product")))
             .drop("_sale_reason", "_has_sale", "_product"))
    return sales, lines


def ingest_summary(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sale month: clean sales, lines and net; quarantined sales and lines.

    Sales and lines are stacked into one table of per-row counts and
    aggregated once by month. Quarantined rows without a month (no sale,
    or a sale without a time) land on the row with NULL ``sale_month``.
    """
    one, zero = F.lit(1), F.lit(0)
    clean, bad = F.col("reason").isNull(), F.col("reason").isNotNull()
    stacked = sales.select(
        "sale_month", F.when(clean, one).otherwise(zero).alias("sales"), zero.alias("lines"),
        F.when(clean, F.col("total_amount")).alias("net"),
        F.when(bad, one).otherwise(zero).alias("quarantined_sales"), zero.alias("quarantined_lines"),
    ).unionByName(lines.select(
        "sale_month", zero.alias("sales"), F.when(clean, one).otherwise(zero).alias("lines"),
        F.lit(None).cast("decimal(12,2)").alias("net"),
        zero.alias("quarantined_sales"), F.when(bad, one).otherwise(zero).alias("quarantined_lines")))
    return stacked.groupBy("sale_month").agg(
        F.sum("sales").cast("bigint").alias("sales"), F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(22,2)").alias("net_total"),
        F.sum("quarantined_sales").cast("bigint").alias("quarantined_sales"),
        F.sum("quarantined_lines").cast("bigint").alias("quarantined_lines"))


def ingest_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 source_dir: str | None = None) -> DataFrame:
    """Ingest ``pos_transactions`` and ``transaction_items`` of ``source_dir``."""
    t = Tables(spark, tables_dir)
    raw = Tables(spark, source_dir or tables_dir)
    sales, lines = classify_sales(raw.pos_transactions, raw.transaction_items, t.customers, t.products)
    sales, lines = materialize(sales, "ingest_sales"), materialize(lines, "ingest_lines")
    out_dir = out_dir or new_run_dir(spark, "ingest_sales")
    sale_cols = [f.split()[0] for f in SCHEMAS["pos_transactions"].split(", ")]
    line_cols = [f.split()[0] for f in SCHEMAS["transaction_items"].split(", ")]
    append_by_month(sales.where(F.col("reason").isNull()).select(*sale_cols, "sale_month"),
                os.path.join(out_dir, "pos_transactions"), "transaction_id")
    append_by_month(lines.where(F.col("reason").isNull()).select(*line_cols, "sale_month"),
                os.path.join(out_dir, "transaction_items"), "item_id")
    load = f"load={dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    sales.where(F.col("reason").isNotNull()).select(*sale_cols, "reason") \
        .write.parquet(os.path.join(out_dir, "quarantine", "pos_transactions", load))
    lines.where(F.col("reason").isNotNull()).select(*line_cols, "reason") \
        .write.parquet(os.path.join(out_dir, "quarantine", "transaction_items", load))
    return ingest_summary(sales, lines)


INGEST_SALES_SQL = """
WITH s AS (
  SELECT DISTINCT t.*, CAST(date_trunc('month', t.created_at) AS DATE) AS sale_month,
         CASE WHEN t.created_at IS NULL THEN 'no_created_at'
              WHEN t.customer_id IS NOT NULL AND t.customer_id NOT IN (SELECT customer_id FROM customers)
                THEN 'unknown_customer' END AS reason
  FROM pos_transactions t),
l AS (
  SELECT i.*, s.sale_month,
         CASE WHEN s.transaction_id IS NULL THEN 'missing_sale'
              WHEN s.reason IS NOT NULL THEN 'sale_quarantined'
              WHEN i.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END AS reason
  FROM (SELECT DISTINCT * FROM transaction_items) i
  LEFT JOIN s ON s.transaction_id = i.transaction_id),
months AS (SELECT sale_month, count(*) FILTER (reason IS NULL) AS sales,
                  coalesce(sum(total_amount) FILTER (reason IS NULL), 0) AS net_total
           FROM s WHERE sale_month IS NOT NULL GROUP BY sale_month)
SELECT m.sale_month, m.sales,
       (SELECT count(*) FROM l WHERE l.reason IS NULL AND l.sale_month = m.sale_month) AS lines,
       m.net_total,
       (SELECT count(*) FROM s WHERE s.reason IS NOT NULL AND s.sale_month = m.sale_month) AS quarantined_sales,
       (SELECT count(*) FROM l WHERE l.reason IS NOT NULL AND l.sale_month = m.sale_month) AS quarantined_lines
FROM months m
UNION ALL
SELECT NULL, 0, 0, 0,
       (SELECT count(*) FROM s WHERE s.reason IS NOT NULL AND s.sale_month IS NULL),
       (SELECT count(*) FROM l WHERE l.reason IS NOT NULL AND l.sale_month IS NULL)
WHERE EXISTS (SELECT 1 FROM s WHERE s.reason IS NOT NULL AND s.sale_month IS NULL)
   OR EXISTS (SELECT 1 FROM l WHERE l.reason IS NOT NULL AND l.sale_month IS NULL)
"""
