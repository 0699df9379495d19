"""Checkout: SQL statements, hand-worked discounts and stock, sequential admission."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tokoflow.operators import checkout as ops
from tokoflow.plans import checkout as jobs
from tokoflow.sources.tables import SCHEMAS, Tables

from .compare import assert_same_rows

CASES = [
    (jobs.build_carts, ops.BUILD_CARTS_SQL),
    (jobs.validate_carts, ops.VALIDATE_CARTS_SQL),
    (jobs.price_carts, ops.PRICE_CARTS_SQL),
    (jobs.best_discount, ops.BEST_DISCOUNT_SQL),
    (jobs.settle_carts, ops.SETTLE_CARTS_SQL),
    (jobs.checkout_preview, ops.PREVIEW_DISCOUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


def _cart_rows(spark, specs):
    base = dt.datetime(2025, 12, 1, 9, 0, 0)
    rows = [(cid, base + dt.timedelta(minutes=cid), base + dt.timedelta(minutes=cid), 1, 1,
             [(p, q) for p, q in items], "cash", None) for cid, items in specs]
    return spark.createDataFrame(rows, SCHEMAS["carts"])


def test_rejected_cart_frees_stock(spark):
    # Stock A = 5, B = 1. Cart 2 wants 2 of B and is refused; cart 3 still fits.
    carts = _cart_rows(spark, [(1, [(10, 3)]), (2, [(10, 2), (11, 2)]), (3, [(10, 2)]), (4, [(10, 1)])])
    products = spark.createDataFrame([(10, 5), (11, 1)], "product_id long, stock int")
    lines = ops.merged_lines(carts)
    got = {r["cart_id"]: r["admitted"] for r in
           ops.admit_by_stock(carts, lines, products).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False}
    stock = {r["product_id"]: r["stock_after"] for r in
             ops.apply_stock(products, lines, ops.admit_by_stock(carts, lines, products)).collect()}
    assert stock == {10: 0, 11: 1}


def test_repeated_keys_and_missing_times_settle(spark):
    """A product listed twice has its lower stock; a cart without a time comes first."""
    rows = [(1, dt.datetime(2025, 12, 1, 9), [(10, 2)]), (1, dt.datetime(2025, 12, 1, 11), [(10, 2)]),
            (2, dt.datetime(2025, 12, 1, 10), [(10, 2)]), (3, None, [(10, 1)])]
    carts = spark.createDataFrame([(c, t, t, 1, 1, items, "cash", None) for c, t, items in rows], SCHEMAS["carts"])
    products = spark.createDataFrame([(10, 4), (10, 9)], "product_id long, stock int")
    lines = spark.createDataFrame([(1, 10, 2), (2, 10, 2), (3, 10, 1)], "cart_id long, product_id long, quantity long")
    got = {r["cart_id"]: r["admitted"] for r in ops.admit_by_stock(carts, lines, products).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_null_stock_admits_nothing(spark):
    carts = _cart_rows(spark, [(1, [(10, 1)])])
    products = spark.createDataFrame([(10, None)], "product_id long, stock int")
    got = ops.admit_by_stock(carts, ops.merged_lines(carts), products).collect()
    assert [(r["cart_id"], r["admitted"]) for r in got] == [(1, False)]


@pytest.mark.parametrize("gross,promos,discount,net", [
    ("50000", [("percentage_discount", "10"), ("fixed_discount", "2000")], "5000", "45000"),
    ("10000", [("percentage_discount", "10"), ("fixed_discount", "2000")], "2000", "8000"),
    ("3000", [("fixed_discount", "5000")], "3000", "0"),
    ("10000", [], "0", "10000"),
    ("10.10", [("percentage_discount", "5")], "0.51", "9.59"),
    ("10000", [("bogo", "100")], "0", "10000"),
])
def test_best_single_discount(spark, gross, promos, discount, net):
    priced = spark.createDataFrame([(1, Decimal(gross))], "cart_id long, gross decimal(33,2)")
    carts = _cart_rows(spark, [(1, [(10, 1)])])
    members = spark.createDataFrame([(1, s) for s in range(len(promos))], "customer_id long, segment_id long")
    offers = spark.createDataFrame([(i, s, t, Decimal(v)) for i, (s, (t, v)) in enumerate(enumerate(promos))],
                                   "promotion_id long, segment_id long, promotion_type string, "
                                   "promotion_value decimal(10,2)")
    row = ops.settle_carts(ops.best_discount(priced, carts, members, offers)).first()
    assert (row["discount"], row["net"]) == (Decimal(discount), Decimal(net))


def _sequential(lines, order, stock):
    left = dict(stock)
    accepted = set()
    for cart in order:
        mine = lines.get(cart, [])
        if all(left.get(p) is not None and q <= left[p] for p, q in mine):
            accepted.add(cart)
            for p, q in mine:
                left[p] -= q
    return accepted


@pytest.mark.parametrize("block_bits", [6, ops.BLOCK_BITS])
def test_admission_equals_sequential_loop(spark, tables_dir, monkeypatch, block_bits):
    monkeypatch.setattr(ops, "BLOCK_BITS", block_bits)
    t = Tables(spark, tables_dir)
    lines = ops.valid_lines(t.carts, ops.validate_carts(t.carts, t.customers, t.products))
    by_cart = {}
    for r in lines.collect():
        by_cart.setdefault(r["cart_id"], []).append((r["product_id"], r["quantity"]))
    order = [r["cart_id"] for r in ops.distinct_carts(t.carts).where(
        F.col("cart_id").isin(list(by_cart))).orderBy("received_at", "cart_id").collect()]
    stock = {r["product_id"]: r["stock"] for r in t.products.collect()}
    got = {r["cart_id"] for r in ops.admit_by_stock(t.carts, lines, t.products).collect() if r["admitted"]}
    assert got == _sequential(by_cart, order, stock)


def test_few_undecided_carts_share_blocks(spark, monkeypatch, caplog):
    """Carts that hinge on one another across all blocks are settled together in the second round."""
    monkeypatch.setattr(ops, "BLOCK_BITS", 4)
    caplog.set_level("INFO", ops.__name__)
    # Every 16th cart wants two products of which the carts like it before and after want one each.
    specs = [(i, [(i // 16, 1), (i // 16 + 1, 1)] if i % 16 == 0 else [(100, 1)]) for i in range(240)]
    products = spark.createDataFrame([(i, 1) for i in range(16)] + [(100, 1000)], "product_id long, stock int")
    carts = _cart_rows(spark, specs).coalesce(1)
    got = {r["cart_id"] for r in ops.admit_by_stock(carts, ops.merged_lines(carts), products).collect() if r["admitted"]}
    assert got == _sequential(dict(specs), range(240), dict(products.collect()))
    assert sum("stock admission round" in r.getMessage() for r in caplog.records) <= 3


def test_checkout_laws(spark, tables_dir):
    t = Tables(spark, tables_dir)
    done = ops.checkout(t.carts, t.customers, t.products, t.segment_memberships, t.promotions)
    rows = done["decisions"].collect()
    assert len(rows) == t.carts.select("cart_id").distinct().count()
    for r in rows:
        if r["status"] == "accepted":
            assert r["reason"] is None
            assert 0 <= r["discount"] <= r["gross"] and r["net"] + r["discount"] == r["gross"]
        else:
            assert r["reason"] in ops.REASONS and r["gross"] is None
    stock = done["stock"].collect()
    assert all(r["stock_after"] >= 0 for r in stock if r["stock_before"] is not None and r["stock_before"] >= 0)
    assert done["sales"].count() == sum(r["status"] == "accepted" for r in rows)


def test_new_stock_reads_the_carts_once(spark, small_dir):
    """Admission and sums share the stored lines, so what is left to compute no longer goes back to the carts."""
    stock = jobs.apply_stock(spark, small_dir)
    assert not [path for path in stock.inputFiles() if "carts.parquet" in path]
