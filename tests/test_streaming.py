"""Streaming jobs equal their batch counterparts, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from tokoflow.operators import checkout as checkout_ops
from tokoflow.operators import sales
from tokoflow.sources.tables import SCHEMAS
from tokoflow.streaming.cart_state import cart_lines_stream, current_cart_lines
from tokoflow.streaming.checkout import checkout_stream, settled_carts
from tokoflow.streaming.turnover import current_turnover, turnover_stream

from .compare import rows_of


def _arrive(spark, rows, schema, folder, chunk):
    """Write ``rows`` as consecutive files of ``chunk`` rows whose modification times follow arrival."""
    os.makedirs(folder, exist_ok=True)
    for i in range(0, len(rows), chunk):
        before = set(os.listdir(folder))
        spark.createDataFrame(rows[i:i + chunk], schema).coalesce(1).write.mode("append").parquet(folder)
        stamp = 1_700_000_000 + len(before)
        for name in set(os.listdir(folder)) - before:
            os.utime(os.path.join(folder, name), (stamp, stamp))


T0 = dt.datetime(2025, 11, 3, 9, 0, 0)


def test_cart_lines_stream_with_repeats_and_restart(spark, tmp_path):
    # Session 1: +2 of product 7, -1 of 7, +1 of 9; event 2 is repeated later.
    # Session 2: +1 of 5 arrives after its later-numbered removal (-1), so it nets to 0.
    scans = [
        (1, 1, T0, 1, 7, 1), (1, 2, T0, 1, 7, 1), (2, 2, T0, 1, 5, -1),
        (1, 3, T0, 1, 7, -1), (1, 2, T0, 1, 7, 1), (2, 1, T0, 1, 5, 1),
        (1, 4, T0, 1, 9, 1), (1, 4, T0, 1, 9, 1),
    ]
    src, out, chk = (str(tmp_path / n) for n in ("src", "out", "chk"))
    _arrive(spark, scans[:4], SCHEMAS["scans"], src, 2)
    cart_lines_stream(spark, src, out, chk)
    _arrive(spark, scans[4:], SCHEMAS["scans"], src, 2)
    cart_lines_stream(spark, src, out, chk)   # restart from the checkpoint
    got = rows_of(current_cart_lines(spark, out).collect())
    expect = rows_of(checkout_ops.build_carts(spark.createDataFrame(scans, SCHEMAS["scans"])).collect())
    assert got == expect == [("1", "7", "1"), ("1", "9", "1")]


def test_turnover_stream_with_late_and_repeated_sales(spark, tmp_path):
    d = Decimal
    rows = [
        (1, 10, 1, d("100.00"), d("0"), "cash", None, T0),
        (2, None, 1, d("50.00"), d("0"), "cash", None, T0),
        (3, 11, 1, d("70.00"), d("0"), "cash", None, T0 + dt.timedelta(days=1)),
        (1, 10, 1, d("100.00"), d("0"), "cash", None, T0),                       # repeat
        (4, 10, 1, d("30.00"), d("0"), "cash", None, T0 - dt.timedelta(days=5)),  # late
        (5, 12, 1, d("20.00"), d("0"), "cash", None, None),                       # no time
        (6, 11, 1, d("10.00"), d("0"), "cash", None, T0 + dt.timedelta(days=1)),
    ]
    src, out, chk = (str(tmp_path / n) for n in ("src", "out", "chk"))
    _arrive(spark, rows[:3], SCHEMAS["pos_transactions"], src, 2)
    turnover_stream(spark, src, out, chk)
    _arrive(spark, rows[3:], SCHEMAS["pos_transactions"], src, 2)
    turnover_stream(spark, src, out, chk)
    tx = spark.createDataFrame(rows, SCHEMAS["pos_transactions"])
    batch = sales.distinct_sales(tx.where("created_at IS NOT NULL")).groupBy(
        sales.F.to_date("created_at").alias("sale_date")).agg(
        sales.F.count(sales.F.lit(1)).alias("transactions"),
        sales.F.count_distinct("customer_id").alias("customers"),
        sales.F.sum("total_amount").alias("net_total"))
    assert rows_of(current_turnover(spark, out).collect()) == rows_of(batch.collect())


def test_checkout_stream_equals_batch_checkout(spark, tmp_path, small_dir):
    from tokoflow.sources.tables import Tables
    t = Tables(spark, small_dir)
    carts = t.carts.orderBy("received_at", "cart_id").collect()
    src, out, chk = (str(tmp_path / n) for n in ("src", "out", "chk"))
    half = len(carts) // 2
    _arrive(spark, [tuple(r) for r in carts[:half]], SCHEMAS["carts"], src, 20)
    args = (t.customers, t.products, t.segment_memberships, t.promotions)
    checkout_stream(spark, src, *args, out, chk)
    _arrive(spark, [tuple(r) for r in carts[half:]], SCHEMAS["carts"], src, 20)
    checkout_stream(spark, src, *args, out, chk)   # restart
    streamed = rows_of(settled_carts(spark, out).collect())
    batch = rows_of(checkout_ops.checkout(t.carts, *args)["decisions"].collect())
    assert streamed == batch


def test_checkout_stream_replaces_output_of_a_crashed_batch(spark, tmp_path, small_dir):
    from tokoflow.sources.tables import Tables
    from tokoflow.streaming.checkout import recorded
    from tokoflow.streaming.common import write_batch
    t = Tables(spark, small_dir)
    carts = [tuple(r) for r in t.carts.orderBy("received_at", "cart_id").collect()]
    src, out, chk = (str(tmp_path / n) for n in ("src", "out", "chk"))
    _arrive(spark, carts[:40], SCHEMAS["carts"], src, 20)      # two files: batches 0 and 1
    args = (t.customers, t.products, t.segment_memberships, t.promotions)
    checkout_stream(spark, src, *args, out, chk)
    # Leftovers of a batch 2 that crashed after writing part of its output and
    # before publishing it (made up for the test: one fake decision and sale).
    junk = spark.createDataFrame([(999_999, "accepted", None, Decimal("1"), Decimal("0"), Decimal("1"))],
                                 "cart_id long, status string, reason string, gross decimal(22,2), "
                                 "discount decimal(22,2), net decimal(22,2)")
    write_batch(junk, os.path.join(out, "decisions"), 2)
    write_batch(spark.createDataFrame([(999_999,)], "transaction_id long"), os.path.join(out, "sales"), 2)
    _arrive(spark, carts[40:], SCHEMAS["carts"], src, 20)
    checkout_stream(spark, src, *args, out, chk)
    streamed = rows_of(settled_carts(spark, out).collect())
    done = checkout_ops.checkout(t.carts, *args)
    assert streamed == rows_of(done["decisions"].collect())
    sold = recorded(spark, out, "sales").select("transaction_id")
    assert sold.count() == sold.distinct().count() == done["sales"].count()
