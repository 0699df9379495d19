"""Incremental RFM: fold newly arrived sales into a stored feature table.

The stored table keeps, per customer, the sale count, spend and latest
purchase of all sales before its ``folded_before`` time; recency is not
stored, because it only depends on the clock. A refresh aggregates only
the sales from that time on, merges the customers they touch, and writes
the result as a new snapshot; customers without new sales keep their row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ntz, whole_days
from ..operators.sales import distinct_sales
from ..session import new_run_dir
from ..sources.sinks import publish_snapshot, read_current
from ..sources.tables import Tables
from .reports import AS_OF

FOLD_CUTOFF = "2025-11-01 00:00:00"


def sales_totals(tx: DataFrame) -> DataFrame:
    """Per customer: sales, spend and latest purchase of distinct timed sales."""
    sales = distinct_sales(tx.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
                           .select("transaction_id", "customer_id", "total_amount", "created_at"))
    return sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").cast("decimal(22,2)").alias("monetary"),
        F.max("created_at").alias("last_purchase"))


def fold(stored: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Merge new per-customer totals into stored ones (counts and spend add up)."""
    touched = (stored.join(new_totals.select("customer_id"), "customer_id", "left_semi")
               .unionByName(new_totals)
               .groupBy("customer_id")
               .agg(F.sum("frequency").alias("frequency"),
                    F.sum("monetary").cast("decimal(22,2)").alias("monetary"),
                    F.max("last_purchase").alias("last_purchase")))
    return stored.join(new_totals.select("customer_id"), "customer_id", "left_anti").unionByName(touched)


def with_recency(totals: DataFrame, as_of) -> DataFrame:
    """Stored totals with recency measured at ``as_of``."""
    return totals.select("customer_id", whole_days(F.col("last_purchase"), ntz(as_of)).alias("recency"),
                         "frequency", "monetary", "last_purchase")


def rfm_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                cutoff=FOLD_CUTOFF, as_of=AS_OF) -> DataFrame:
    """Store RFM totals of sales before ``cutoff``, then fold in the sales from it on."""
    tx = Tables(spark, tables_dir).pos_transactions
    out_dir = out_dir or new_run_dir(spark, "rfm_refresh")
    at = ntz(cutoff)
    publish_snapshot(out_dir, {"rfm_totals": sales_totals(tx.where(F.col("created_at") < at))})
    stored = read_current(spark, out_dir, "rfm_totals")
    fresh = sales_totals(tx.where(F.col("created_at") >= at))
    publish_snapshot(out_dir, {"rfm_totals": fold(stored, fresh)})
    return with_recency(read_current(spark, out_dir, "rfm_totals"), as_of)
