"""Segmentation laws, label rules and description formats."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import hypothesis.strategies as st
import pytest
from hypothesis import given, settings
from pyspark.sql import functions as F

from tokoflow.operators import checkout as checkout_ops
from tokoflow.operators import segments
from tokoflow.plans import segmentation
from tokoflow.sources.sinks import read_current
from tokoflow.sources.tables import SCHEMAS, Tables


def test_segment_customers_laws(spark, tables_dir, tmp_path):
    out = str(tmp_path)
    result = segmentation.segment_customers(spark, tables_dir, out)
    t = Tables(spark, tables_dir)
    rows = result.collect()
    assert len(rows) == t.customers.count() == len({r["customer_id"] for r in rows})
    by_rank = {}
    for r in rows:
        by_rank.setdefault(r["cluster_rank"], set()).add(r["segment_id"])
    assert all(len(ids) == 1 for ids in by_rank.values())
    assert {r["segment_name"] for r in rows if r["cluster_rank"] is None} == {"New Customer"}
    assert all((r["recency"], r["frequency"], r["monetary"]) == (-1, 0, Decimal("0.00"))
               for r in rows if r["cluster_rank"] is None)
    spend = result.where("cluster_rank IS NOT NULL").groupBy("cluster_rank").agg(F.avg("monetary").alias("m")) \
        .orderBy("cluster_rank").collect()
    assert [r["cluster_rank"] for r in spend] == [0, 1, 2]
    assert [r["m"] for r in spend] == sorted([r["m"] for r in spend], reverse=True)
    # Rank i goes to the (i+1)-th segment by id among those not named 'New Customer'.
    reusable = [r["segment_id"] for r in t.customer_segments.where("segment_name <> 'New Customer'")
                .orderBy("segment_id").collect()]
    assert all(by_rank[i] == {reusable[i]} for i in range(3))
    members = read_current(spark, out, "segment_memberships")
    assert members.count() == members.select("customer_id").distinct().count() == len(rows)
    segs = {r["segment_id"]: r for r in read_current(spark, out, "customer_segments").collect()}
    assert segs[reusable[0]]["description"].startswith("Rata-rata belanja Rp ")
    assert sum(r["segment_name"] == "New Customer" for r in segs.values()) == 1


def test_labels_reuse_find_and_create(spark):
    segs = spark.createDataFrame([(1, "VIP", None, "#28a745", None), (5, "New Customer", None, "#17a2b8", None),
                                  (6, "Pelanggan Setia", None, "#6f42c1", None)], SCHEMAS["customer_segments"])
    got = {r["cluster_rank"]: (r["segment_id"], r["segment_name"], r["color"], r["action"])
           for r in segments.label_segments(segs, ks=(5,)).collect()}
    assert got == {0: (1, "VIP", "#28a745", "reused"), 1: (6, "Pelanggan Setia", "#6f42c1", "reused"),
                   2: (7, "Occasional Shopper", "#ffc107", "created"), 3: (8, "At Risk", "#6c757d", "created"),
                   4: (5, "New Customer", "#17a2b8", "found")}
    tiers = {r["cluster_rank"]: (r["segment_name"], r["existed"])
             for r in segments.label_tiers(segs, ks=(5,)).collect()}
    assert tiers == {0: ("VIP / Platinum", False), 1: ("Gold / Loyal", False), 2: ("Silver / Occasional", False),
                     3: ("Bronze / At Risk", False), 4: ("Segment 4", False)}


def test_fewer_buyers_than_k_changes_nothing(spark, small_dir, tmp_path):
    out = tmp_path / "run"
    result = segmentation.segment_customers(spark, small_dir, str(out), k=10_000)
    assert result.count() == 0 and not out.exists()


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=5e7, allow_nan=False), min_size=1, max_size=30))
def test_description_numbers_match_python_formatting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(F.format_number("x", 0).alias("m"),
                     F.regexp_replace(F.format_number("x", 1), ",", "").alias("f")).collect()
    assert [r["m"] for r in rows] == [f"{v:,.0f}" for v in values]
    assert [r["f"] for r in rows] == [f"{v:.1f}" for v in values]


def _sequential(carts, stock):
    left = dict(stock)
    accepted = set()
    for cart_id, lines in carts:
        merged = {}
        for p, q in lines:
            merged[p] = merged.get(p, 0) + q
        if all(left.get(p) is not None and q <= left[p] for p, q in merged.items()):
            accepted.add(cart_id)
            for p, q in merged.items():
                left[p] -= q
    return accepted


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4)), min_size=1, max_size=3),
                min_size=1, max_size=25),
       st.lists(st.one_of(st.none(), st.integers(0, 8)), min_size=4, max_size=4))
def test_admission_equals_sequential_on_random_carts(spark, carts, stocks):
    t0 = dt.datetime(2025, 12, 1, 8, 0, 0)
    # Arrival times jump across hours so that the running sums span several buckets.
    rows = [(i + 1, t0, t0 + dt.timedelta(minutes=37 * i), 1, 1, lines, "cash", None)
            for i, lines in enumerate(carts)]
    cart_df = spark.createDataFrame(rows, SCHEMAS["carts"])
    products = spark.createDataFrame([(p + 1, s) for p, s in enumerate(stocks)], "product_id long, stock int")
    lines = checkout_ops.merged_lines(cart_df)
    expect = _sequential([(i + 1, lines_) for i, lines_ in enumerate(carts)],
                         {p + 1: s for p, s in enumerate(stocks)})
    got = {r["cart_id"] for r in checkout_ops.admit_by_stock(cart_df, lines, products).collect() if r["admitted"]}
    assert got == expect


def test_k_sweep_laws(spark, tables_dir):
    rows = segmentation.kmeans_k_sweep(spark, tables_dir).orderBy("k").collect()
    assert [r["k"] for r in rows] == [3, 4, 5]
    assert all(-1 <= r["silhouette"] <= 1 and r["smallest"] >= 1 for r in rows)
    assert all(b["inertia"] <= 1.02 * a["inertia"] for a, b in zip(rows, rows[1:]))
