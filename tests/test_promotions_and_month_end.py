"""Promotion backtest, streamed customer features, month end and rules on single values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tokoflow.operators import checkout as checkout_steps
from tokoflow.operators.maintenance import product_upserts
from tokoflow.operators.promotions import PROMOTION_BACKTEST_SQL
from tokoflow.operators.segmentation import buyer_features
from tokoflow.operators.segments import segment_profile
from tokoflow.plans.checkout import checkout
from tokoflow.plans.ingest import ingest_summary
from tokoflow.plans.month_end import month_end
from tokoflow.plans.reports import promotion_backtest
from tokoflow.sources.sinks import read_current
from tokoflow.sources.tables import SCHEMAS, Tables
from tokoflow.streaming.rfm import current_rfm, fold_batch, rfm_stream


def test_backtest_equals_sql(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        assert_same_rows(promotion_backtest(spark, folder), duck_for(folder), PROMOTION_BACKTEST_SQL)


def test_rfm_stream_counts_repeats_and_replays_once(spark, tmp_path):
    day = dt.datetime(2025, 11, 1, 12)
    sales = [(i, i % 3 or None, None, 10 * i, None, "cash", None, day - dt.timedelta(days=i)) for i in range(1, 8)]
    schema = SCHEMAS["pos_transactions"].replace("total_amount DECIMAL(12,2)", "total_amount BIGINT")

    def arrive(rows):
        spark.createDataFrame(rows, schema).withColumn("total_amount", F.col("total_amount").cast("decimal(12,2)")) \
            .coalesce(1).write.mode("append").parquet(source)

    source, store, checkpoint = (str(tmp_path / name) for name in ("sales", "store", "checkpoint"))
    arrive(sales[:4] + sales[:1])
    rfm_stream(spark, source, store, checkpoint)
    arrive(sales[3:])
    rfm_stream(spark, source, store, checkpoint)
    # A batch that comes again after a stop is already in the table.
    fold_batch(spark.read.parquet(source), 1, store)
    rows = {r.customer_id: tuple(r)[1:4] for r in current_rfm(spark, store, "2025-12-01 00:00:00").collect()}
    assert rows == {1: (30, 3, 120), 2: (31, 2, 70)}


def test_month_end(spark, tables_dir, tmp_path):
    result = month_end(spark, tables_dir, str(tmp_path / "out")).cache()
    t = Tables(spark, tables_dir)
    accepted = checkout(spark, tables_dir).where("status = 'accepted'").count()
    assert result.agg(F.sum("new_sales")).first()[0] == accepted > 0
    assert result.count() == t.customers.count() == result.select("customer_id").distinct().count()
    new = read_current(spark, str(tmp_path / "out"), "pos_transactions")
    assert new.count() == accepted and new.join(t.pos_transactions, "transaction_id").count() == 0
    before = t.pos_transactions.where("created_at is not null").select("transaction_id", "customer_id").distinct()
    frequency = before.unionByName(new.select("transaction_id", "customer_id")).groupBy("customer_id").count()
    assert result.join(frequency, "customer_id", "left").where("frequency != coalesce(count, 0)").count() == 0
    means = [r.m for r in result.where("cluster_rank is not null").groupBy("cluster_rank")
             .agg(F.avg("monetary").alias("m")).orderBy("cluster_rank").collect()]
    assert len(means) == 3 and means == sorted(means, reverse=True)


def test_white_space_is_no_sku_or_name(spark):
    now = dt.datetime(2026, 1, 1)
    changes = spark.createDataFrame([(1, now, "upsert", None, "  ", "\t\n", None, None, 1, "lainnya", "pcs")],
                                    SCHEMAS["product_changes"]).withColumn("price", F.lit(1).cast("decimal(12,2)"))
    row = product_upserts(changes, spark.createDataFrame([], SCHEMAS["products"])).first()
    assert (row.outcome, row.reasons) == ("rejected", ["sku", "name"])


def test_profile_counts_buyers_with_negative_recency(spark):
    rows = [(1, "a", "#fff", -1, 1, 5), (1, "a", "#fff", 11, 1, 5), (1, "a", "#fff", -1, 0, 0)]
    profile = segment_profile(spark.createDataFrame(
        rows, "segment_id int, segment_name string, color string, recency int, frequency int, monetary int")).first()
    assert (profile.members, profile.recency_mean, profile.recency_min) == (3, 5, -1)


def test_months_of_refused_sales_are_reported(spark):
    month = dt.date(2025, 1, 1)
    sales = spark.createDataFrame([(month, "unknown_customer")], "sale_month date, reason string") \
        .withColumn("total_amount", F.lit(3).cast("decimal(12,2)"))
    row = ingest_summary(sales, sales.limit(0)).first()
    assert (row.sale_month, row.sales, row.net_total, row.quarantined_sales) == (month, 0, 0, 1)


def test_no_growing_table_is_broadcast_at_month_end(spark, tables_dir):
    """Customers, products and carts would pass through the driver with every such join."""
    t = Tables(spark, tables_dir)
    checks = checkout_steps.validate_carts(t.carts, t.customers, t.products)
    lines = checkout_steps.valid_lines(t.carts, checks)
    for step in (checks, lines, checkout_steps.price_carts(lines, t.products),
                 checkout_steps.apply_stock(t.products, lines, checks.select("cart_id", F.col("valid").alias("admitted"))),
                 buyer_features(t.pos_transactions, t.customers, "2026-01-01 00:00:00")):
        assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()
