"""Small hand-worked cases: recency boundaries, period reports, formats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tokoflow.functions.formatting import payment_label, promotion_value_label, rupiah
from tokoflow.operators import sales, segmentation
from tokoflow.sources.tables import SCHEMAS

AS_OF = "2025-06-10 12:00:00"


@pytest.fixture()
def hand_sales(spark):
    d, t = Decimal, dt.datetime
    rows = [
        (1, 1, 1, d("100000"), d("0"), "cash", None, t(2025, 4, 30, 23, 59, 59)),
        (2, 1, 1, d("90000"), d("10000"), "cash", None, t(2025, 5, 1, 0, 0, 0)),
        (3, 1, 1, d("45000"), d("5000"), "cash", None, t(2025, 6, 9, 18, 0, 0)),
        (4, 2, 1, d("20000"), d("0"), "cash", None, t(2025, 3, 1, 9, 0, 0)),
        (5, 2, 1, d("19000"), d("1000"), "cash", None, t(2025, 6, 9, 8, 0, 0)),
        (6, 3, 1, d("5000"), d("0"), "cash", None, t(2025, 1, 15, 12, 0, 0)),
        (7, None, 1, d("7000"), d("0"), "cash", None, t(2025, 6, 9, 10, 0, 0)),
        (6, 3, 1, d("5000"), d("0"), "cash", None, t(2025, 1, 15, 12, 0, 0)),  # resent copy
    ]
    return spark.createDataFrame(rows, SCHEMAS["pos_transactions"])


@pytest.fixture()
def hand_customers(spark):
    rows = [(i, f"Pelanggan {i}", "081234567890", None, None, None) for i in (1, 2, 3, 4)]
    return spark.createDataFrame(rows, SCHEMAS["customers"])


def test_rfm_whole_days(hand_sales):
    got = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"])
           for r in sales.rfm(hand_sales, AS_OF).collect()}
    assert got == {1: (0, 3, Decimal("235000.00")), 2: (1, 2, Decimal("39000.00")),
                   3: (146, 1, Decimal("5000.00"))}


def test_daily_turnover_and_comparison(hand_sales):
    day = sales.daily_turnover(hand_sales, "2025-06-09", "2025-06-09").collect()
    assert [(r["transactions"], r["customers"], r["net_total"]) for r in day] == [(3, 2, Decimal("71000.00"))]
    cmp = sales.turnover_comparison(hand_sales, "2025-05-01 00:00:00").first()
    assert (cmp["before"], cmp["after"]) == (Decimal("125000.00"), Decimal("161000.00"))
    assert cmp["change_pct"] == pytest.approx(28.8)


def test_daily_counts_zero_filled(hand_sales):
    rows = sales.daily_counts(hand_sales, "2025-06-10").collect()
    assert [r["transactions"] for r in rows] == [0, 0, 0, 0, 0, 3, 0]
    assert rows[-1]["weekday"] == "Tue" and rows[0]["sale_date"] == dt.date(2025, 6, 4)


def test_turnover_report_without_sales(hand_sales):
    rows = sales.turnover_report(hand_sales, "2030-01-01", "2030-01-31").collect()
    assert [(r["sale_date"], r["transactions"], r["customers"], r["net_total"]) for r in rows] == \
        [(None, 0, 0, Decimal("0.00"))]


def test_non_buyer_and_too_few_buyers(spark, hand_sales, hand_customers):
    from tokoflow.operators import segments
    assert [r["customer_id"] for r in segments.never_purchased(hand_customers, hand_sales).collect()] == [4]
    scaled = segmentation.scaled_buyers(hand_sales, hand_customers, AS_OF)
    assert scaled.count() == 3   # fewer than k = 4 buyers: segmentation has nothing to do
    z = {r["customer_id"]: r["frequency_z"] for r in scaled.collect()}
    assert sum(z.values()) == pytest.approx(0.0, abs=1e-12)


def test_rupiah_and_labels(spark):
    rows = spark.createDataFrame(
        [(None,), (Decimal("2.5"),), (Decimal("3.5"),), (Decimal("1234567.5"),), (Decimal("-1000"),)],
        "v decimal(12,2)").select(rupiah(F.col("v")).alias("t")).collect()
    assert [r["t"] for r in rows] == ["Rp 0", "Rp 2", "Rp 4", "Rp 1.234.568", "Rp -1.000"]
    labels = spark.createDataFrame(
        [("percentage_discount", Decimal("7.50")), ("percentage_discount", Decimal("120")),
         ("fixed_discount", Decimal("2000"))], "t string, v decimal(10,2)") \
        .select(promotion_value_label(F.col("t"), F.col("v")).alias("l")).collect()
    assert [r["l"] for r in labels] == ["7%", "120%", "Rp 2.000"]
    methods = spark.createDataFrame([("cash",), ("card",), ("qris",), ("",), (None,), (" card",), ("TUNAI",)],
                                    "m string").select(payment_label(F.col("m")).alias("l")).collect()
    assert [r["l"] for r in methods] == ["Tunai", "Kartu", "QRIS", "-", "-", " card", "Tunai".capitalize()]


def test_approx_customers_large_and_small_days(spark):
    t0, t1 = dt.datetime(2025, 6, 1, 9, 0), dt.datetime(2025, 6, 2, 9, 0)
    rows = [(i, i % 5000, 1, Decimal("1"), Decimal("0"), "cash", None, t0) for i in range(8000)]
    rows += [(10_000 + i, i % 40, 1, Decimal("1"), Decimal("0"), "cash", None, t1) for i in range(90)]
    rows += [(10_000, 0, 1, Decimal("1"), Decimal("0"), "cash", None, t1)]          # a resent copy
    rows += [(20_000, None, 1, Decimal("1"), Decimal("0"), "cash", None, t1)]       # a guest
    got = {r["sale_date"]: (r["transactions"], r["customers_approx"])
           for r in sales.approx_daily_customers(spark.createDataFrame(rows, SCHEMAS["pos_transactions"])).collect()}
    assert got[dt.date(2025, 6, 2)] == (91, 40)
    assert got[dt.date(2025, 6, 1)][0] == 8000
    assert abs(got[dt.date(2025, 6, 1)][1] - 5000) <= 250
