"""Product reports and till offers against plain SQL, odd rows, and the score of a fresh segmentation."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pytest

from tokoflow.operators import maintenance, products, segments
from tokoflow.plans import exports, reports, segmentation
from tokoflow.sources.catalog import load_catalog
from tokoflow.sources.tables import SCHEMAS

from .compare import assert_same_rows

CASES = [
    (reports.product_turnover, products.PRODUCT_TURNOVER_SQL),
    (reports.restock_plan, products.RESTOCK_PLAN_SQL),
    (reports.bought_together, products.BOUGHT_TOGETHER_SQL),
    (reports.product_pages, products.PRODUCT_PAGES_SQL),
    (exports.till_offers, segments.TILL_OFFERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


def test_restock_order_with_missing_and_negative_stock(spark):
    stock = spark.createDataFrame([(1, None, "a", None, None, 10, None, None), (2, None, "b", None, None, None, None, None),
                                   (3, None, "c", None, None, -1, None, None), (4, None, "d", None, None, 5, None, None)],
                                  SCHEMAS["products"])
    at = dt.datetime(2025, 11, 30, 23, 59)
    tx = spark.createDataFrame([(1, 1, 1, Decimal(1), None, "cash", None, at)] * 2, SCHEMAS["pos_transactions"])
    items = spark.createDataFrame([(1, 1, 1, 3, Decimal(1))] * 2, SCHEMAS["transaction_items"])
    rows = products.restock_plan(stock, tx, items, "2025-11-30").orderBy("position").collect()
    assert [(r["product_id"], r["sold"], r["days_left"]) for r in rows] == \
        [(3, 0, 0.0), (1, 3, 100.0), (2, 0, None), (4, 0, None)]


def test_turnover_spreads_sales_over_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(products, "LINES_PER_TASK", 10)
    at = dt.datetime(2025, 11, 30)
    tx = spark.createDataFrame([(i, 1, 1, Decimal(1), None, "cash", None, at) for i in range(100)], SCHEMAS["pos_transactions"])
    items = spark.createDataFrame([(i, i // 2, 1, 1, Decimal(2)) for i in range(200)], SCHEMAS["transaction_items"])
    report = products.product_turnover(tx, items, spark.createDataFrame([], SCHEMAS["products"]))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(transaction_id#\d+L?, (\d+)\)", plan)) == {"20"}
    assert [(r["sales"], r["units"], r["turnover"]) for r in report.collect()] == [(100, 200, Decimal(400))]


def test_segmentation_score_laws(spark, tables_dir):
    rows = segmentation.segmentation_score(spark, tables_dir).orderBy("cluster_rank").collect()
    assert [r["cluster_rank"] for r in rows] == [0, 1, 2]
    assert len({r["score"] for r in rows}) == 1
    assert rows[0]["score"] == pytest.approx(
        sum(r["silhouette"] * r["customers"] for r in rows) / sum(r["customers"] for r in rows))
    assert segmentation.segmentation_score(spark, tables_dir, k=1_000_000).count() == 0


def test_phone_shared_by_many_customers(spark):
    """A placeholder number, made up for the test, is taken for everyone but a sole holder."""
    held = spark.createDataFrame([(i, "x", "0000000000", None, None, None) for i in range(1, 200)]
                                 + [(500, "y", "0811111111", None, None, None)], SCHEMAS["customers"])
    at = dt.datetime(2025, 11, 1)
    changes = spark.createDataFrame([(1, at, "upsert", 5, "x", "0000000000", None, None),
                                     (2, at, "upsert", 500, "y", "0811111111", None, None),
                                     (3, at, "upsert", None, "z", "0822222222", None, None)],
                                    SCHEMAS["customer_changes"])
    got = {r["change_id"]: (r["outcome"], r["reasons"], r["customer_id"])
           for r in maintenance.customer_upserts(changes, held).collect()}
    assert got == {1: ("rejected", ["phone_taken"], 5), 2: ("applied", [], 500), 3: ("applied", [], 501)}


def test_catalogue_files_are_numbered_together(spark, tmp_path):
    for name, goods in (("a.json", ["Beras", "Gula"]), ("b.json", ["Teh"])):
        (tmp_path / name).write_text(json.dumps([{"name": g, "price": 1, "stock": 1} for g in goods]))
    rows = load_catalog(spark, str(tmp_path)).orderBy("product_id").collect()
    assert [(r["product_id"], r["sku"], r["name"]) for r in rows] == \
        [(1, "PRD-001", "Beras"), (2, "PRD-002", "Gula"), (3, "PRD-003", "Teh")]
