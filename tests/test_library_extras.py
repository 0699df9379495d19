"""Smaller library pieces: formats, lookups, conflicts, maintenance of the
dimension tables, deterministic K-Means and nested offers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokoflow.functions import dates, formatting, text
from tokoflow.operators import catalog, maintenance, quality, segments
from tokoflow.sources.tables import SCHEMAS

NOW = dt.datetime(2025, 11, 3, 9, 0, 0)


def test_dates_and_labels(spark):
    df = spark.createDataFrame([("2025-5-1", dt.datetime(2025, 5, 1, 14, 5)), ("2025-02-30", None), ("abc", None)],
                               "s string, t timestamp_ntz")
    rows = df.select(dates.parse_date("s").alias("d"), dates.long_date(F.col("t")).alias("l"),
                     dates.short_date(F.col("t")).alias("sd"), dates.clock_time(F.col("t")).alias("c"),
                     dates.weekday_name(F.col("t")).alias("w")).collect()
    assert rows[0] == (dt.date(2025, 5, 1), "01 May 2025", "01/05/2025", "14:05", "Thu")
    assert rows[1]["d"] is None and rows[2]["d"] is None
    changes = spark.createDataFrame([(28.8,), (0.0,), (-5.0,), (1234.5678,)], "p double") \
        .select(formatting.change_label(F.col("p")).alias("x")).collect()
    assert [r["x"] for r in changes] == ["+28.80%", "0%", "-5.00%", "+1234.57%"]


def test_shorten_and_title_case(spark):
    long_address = "Jl. Melati Raya No. 12, Kelurahan Sukamaju, Bandung"
    rows = spark.createDataFrame([(long_address,), ("Jl. Mawar 3",), ("x" * 40,)], "a string") \
        .select(text.shorten(F.col("a")).alias("s"), text.title_case(F.lit("makanan ringan")).alias("t")).collect()
    assert rows[0]["s"] == "Jl. Melati Raya No. 12,..."
    assert rows[1]["s"] == "Jl. Mawar 3"
    assert rows[2]["s"] == "x" * 27 + "..."
    assert rows[0]["t"] == "Makanan Ringan"


def test_lookup_rows_reports_misses(spark):
    products = spark.createDataFrame([(1, "PRD-001"), (2, "PRD-002")], "product_id long, sku string")
    keys = spark.createDataFrame([(2,), (5,), (2,), (None,)], "product_id long")
    got = {(r["product_id"], r["sku"], r["found"]) for r in catalog.lookup_rows(products, keys, "product_id").collect()}
    assert got == {(2, "PRD-002", True), (5, None, False)}


def test_conflicts_and_batch_duplicates(spark):
    users = spark.createDataFrame([(1, "kasir_a", "a@toko.id", "cashier"), (2, "kasir_b", "b@toko.id", "cashier")],
                                  SCHEMAS["app_users"])
    changes = spark.createDataFrame([(10, 1, "kasir_b"), (11, None, "kasir_c"), (12, None, "kasir_c"), (13, 2, "kasir_b")],
                                    "change_id long, user_id long, username string")
    got = {tuple(r) for r in quality.find_conflicts(changes, users, "user_id", "username").collect()}
    assert got == {(10, "username", 2)}
    dup = {r["change_id"] for r in quality.batch_duplicates(changes, "username").collect()}
    assert dup == {10, 11, 12, 13}


def _changes(spark, rows, schema):
    return spark.createDataFrame(rows, "change_id long, changed_at timestamp_ntz, op string, " + schema)


def test_segment_and_user_upserts(spark):
    segs = spark.createDataFrame([(1, "VIP", None, "#28a745", None), (2, "At Risk", None, "#6c757d", None)],
                                 SCHEMAS["customer_segments"])
    changes = _changes(spark, [
        (1, NOW, "upsert", 1, "VIP Gold", "#ffd700"),
        (2, NOW, "upsert", None, "At Risk", "#fff"),       # name held by segment 2
        (3, NOW, "upsert", None, "XY", "blue"),            # too short, bad colour
        (4, NOW, "upsert", 9, "Baru", "#123456"),           # unknown id
    ], "segment_id long, segment_name string, color string")
    got = {r["change_id"]: (r["outcome"], r["reasons"], r["segment_id"])
           for r in maintenance.segment_upserts(changes, segs).collect()}
    assert got == {1: ("applied", [], 1), 2: ("rejected", ["segment_name_taken"], None),
                   3: ("rejected", ["name", "color"], None), 4: ("rejected", ["unknown_segment"], 9)}
    users = spark.createDataFrame([(1, "kasir_a", "a@toko.id", "cashier")], SCHEMAS["app_users"])
    uchanges = _changes(spark, [
        (1, NOW, "upsert", None, "kasir_b", "b@toko.id", "cashier"),
        (2, NOW, "upsert", None, "abc", "a@toko.id", "owner"),
    ], "user_id long, username string, email string, role string")
    got = {r["change_id"]: (r["outcome"], r["reasons"], r["user_id"])
           for r in maintenance.user_upserts(uchanges, users).collect()}
    assert got == {1: ("applied", [], 2), 2: ("rejected", ["username", "role", "email_taken"], None)}


def test_promotion_upserts(spark):
    segs = spark.createDataFrame([(1, "VIP", None, "#28a745", None), (2, "Baru", None, "#17a2b8", None)],
                                 SCHEMAS["customer_segments"])
    promos = spark.createDataFrame([(1, 1, "percentage_discount", Decimal("10"), None)], SCHEMAS["promotions"])
    changes = _changes(spark, [
        (1, NOW, "upsert", None, 2, "fixed_discount", Decimal("5000"), None),
        (2, NOW, "upsert", None, 1, "percentage_discount", Decimal("120"), None),
        (3, NOW, "upsert", None, 7, "bogo", Decimal("-1"), None),
    ], "promotion_id long, segment_id long, promotion_type string, promotion_value decimal(10,2), "
       "description string")
    got = {r["change_id"]: (r["outcome"], r["reasons"])
           for r in maintenance.promotion_upserts(changes, promos, segs).collect()}
    assert got == {1: ("applied", []), 2: ("rejected", ["percent_over_100", "segment_id_taken"]),
                   3: ("rejected", ["segment", "type", "value"])}


def test_segment_purge_and_cascades(spark):
    segs = spark.createDataFrame([(1, "VIP", None, None, None), (2, "Lama", None, None, None)],
                                 SCHEMAS["customer_segments"])
    members = spark.createDataFrame([(5, 1, None)], SCHEMAS["segment_memberships"])
    promos = spark.createDataFrame([(1, 1, "fixed_discount", Decimal("1"), None),
                                    (2, 2, "fixed_discount", Decimal("2"), None)], SCHEMAS["promotions"])
    changes = spark.createDataFrame([(1, NOW, "delete", 1), (2, NOW, "delete", 2), (3, NOW, "delete", 3)],
                                    "change_id long, changed_at timestamp_ntz, op string, segment_id long")
    done = maintenance.purge_segments(changes, segs, members, promos)
    assert {r["change_id"]: r["outcome"] for r in done["outcomes"].collect()} == \
        {1: "refused", 2: "deleted", 3: "unknown"}
    assert [r["segment_id"] for r in done["customer_segments"].collect()] == [1]
    assert [r["promotion_id"] for r in done["promotions"].collect()] == [1]
    tx = spark.createDataFrame([(1, 5, 3, Decimal("1"), Decimal("0"), "cash", None, NOW),
                                (2, 5, 4, Decimal("2"), Decimal("0"), "cash", None, NOW)], SCHEMAS["pos_transactions"])
    items = spark.createDataFrame([(10, 1, 7, 1, Decimal("1")), (11, 2, 7, 1, Decimal("2"))],
                                  SCHEMAS["transaction_items"])
    gone = maintenance.delete_transactions(tx, items, spark.createDataFrame([(1,)], "transaction_id long"))
    assert [r["item_id"] for r in gone["transaction_items"].collect()] == [11]
    users = spark.createDataFrame([(3, "kasir_a", "a@toko.id", "cashier"), (4, "kasir_b", "b@toko.id", "cashier")],
                                  SCHEMAS["app_users"])
    left = maintenance.delete_users(users, tx, spark.createDataFrame([(3,)], "user_id long"))
    assert {r["transaction_id"]: r["user_id"] for r in left["pos_transactions"].collect()} == {1: None, 2: 4}
    assert [r["user_id"] for r in left["app_users"].collect()] == [4]


def _numpy_lloyd(x, centers):
    for _ in range(300):
        d = ((x[:, None, :] - centers[None]) ** 2).sum(-1)
        lab = d.argmin(1)
        new = np.array([x[lab == j].mean(0) if (lab == j).any() else centers[j] for j in range(len(centers))])
        if np.abs(new - centers).max() <= 1e-12:
            break
        centers = new
    return lab, ((x - centers[lab]) ** 2).sum()


def test_nested_offers(spark):
    customers = spark.createDataFrame([(1, "Ani", None, None, None, None), (2, "Budi", None, None, None, None),
                                       (3, "Citra", None, None, None, None)], SCHEMAS["customers"])
    segs = spark.createDataFrame([(1, "VIP", None, None, None), (2, "Baru", None, None, None)],
                                 SCHEMAS["customer_segments"])
    members = spark.createDataFrame([(1, 1, None), (1, 2, None), (2, 2, None)], SCHEMAS["segment_memberships"])
    promos = spark.createDataFrame([(1, 1, "percentage_discount", Decimal("10"), None),
                                    (2, 1, "fixed_discount", Decimal("3000"), None)], SCHEMAS["promotions"])
    rows = {r["customer_id"]: r for r in segments.till_offers(customers, members, segs, promos).collect()}
    assert [s["name"] for s in rows[1]["segments"]] == ["VIP", "Baru"]
    assert [p["value"] for p in rows[1]["promotions"]] == [10, 3000]
    assert [s["name"] for s in rows[2]["segments"]] == ["Baru"] and rows[2]["promotions"] == []
    assert rows[3]["segments"] == [] and rows[3]["promotions"] == []
