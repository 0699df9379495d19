"""Ingest, incremental RFM, exports and catalogue loading."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tokoflow.plans import exports, ingest, refresh, reports
from tokoflow.sources.catalog import load_catalog

from .compare import assert_same_rows, rows_of


def test_ingest_matches_sql_and_is_idempotent(spark, duck, tables_dir, tmp_path):
    out = str(tmp_path)
    first = ingest.ingest_sales(spark, tables_dir, out)
    assert_same_rows(first, duck, ingest.INGEST_SALES_SQL)
    sales_path = os.path.join(out, "pos_transactions")
    n = spark.read.parquet(sales_path).count()
    again = ingest.ingest_sales(spark, tables_dir, out)
    assert rows_of(again.collect()) == rows_of(first.collect())
    assert spark.read.parquet(sales_path).count() == n
    clean = first.where("sale_month IS NOT NULL").agg(F.sum("sales")).first()[0]
    assert n == clean
    assert spark.read.parquet(os.path.join(out, "quarantine", "pos_transactions")).where("reason IS NULL").count() == 0


def test_refresh_equals_full_rfm(spark, tables_dir, tmp_path):
    refreshed = refresh.rfm_refresh(spark, tables_dir, str(tmp_path))
    assert rows_of(refreshed.collect()) == rows_of(reports.rfm(spark, tables_dir).collect())


def test_exports_read_back(spark, tables_dir, tmp_path):
    result = {(r["report"], r["format"]): r["rows"] for r in exports.export_reports(spark, tables_dir, str(tmp_path)).collect()}
    expect = {"turnover": reports.turnover_report(spark, tables_dir).count(),
              "ledger": reports.formatted_ledger(spark, tables_dir).count(),
              "segments": reports.segment_profile(spark, tables_dir).count()}
    assert result == {(r, f): n for r, n in expect.items() for f in ("csv", "json")}
    header = open(next(p for p in (tmp_path / "ledger" / "csv").iterdir() if p.suffix == ".csv")).readline()
    assert header.strip().split(",")[:3] == ["transaction_id", "date_label", "time_label"]


def test_catalog_positions_and_skus(spark, tmp_path):
    items = [{"name": "Beras 5kg", "category": "sembako", "price": 72000, "stock": 40, "unit": "karung"}] + \
            [{"name": f"Item {i}", "category": "lainnya", "price": 1000.5, "stock": i} for i in range(2, 1002)]
    path = tmp_path / "catalog.json"
    path.write_text(json.dumps(items))
    rows = load_catalog(spark, str(path)).orderBy("product_id").collect()
    assert len(rows) == 1001
    assert (rows[0]["sku"], rows[0]["name"], rows[0]["unit"]) == ("PRD-001", "Beras 5kg", "karung")
    assert (rows[998]["sku"], rows[999]["sku"], rows[1000]["sku"]) == ("PRD-999", "PRD-1000", "PRD-1001")
    assert rows[1]["unit"] == "pcs" and str(rows[1]["price"]) == "1000.50"


def test_write_sales_is_idempotent_and_partitioned(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    from tokoflow.sources.sinks import write_sales
    from tokoflow.sources.tables import SCHEMAS
    sales_rows = [(1, 5, 1, Decimal("10"), Decimal("0"), "cash", None, dt.datetime(2025, 10, 31, 23, 0)),
                  (2, 6, 1, Decimal("20"), Decimal("0"), "qris", None, dt.datetime(2025, 11, 1, 8, 0))]
    line_rows = [(100, 1, 7, 2, Decimal("5")), (200, 2, 7, 1, Decimal("20"))]
    sales_df = spark.createDataFrame(sales_rows, SCHEMAS["pos_transactions"])
    lines_df = spark.createDataFrame(line_rows, SCHEMAS["transaction_items"])
    write_sales(sales_df, lines_df, str(tmp_path))
    write_sales(sales_df, lines_df, str(tmp_path))
    sales = spark.read.parquet(str(tmp_path / "pos_transactions"))
    lines = spark.read.parquet(str(tmp_path / "transaction_items"))
    assert sales.count() == 2 and lines.count() == 2
    months = {r["item_id"]: str(r["sale_month"]) for r in lines.collect()}
    assert months == {100: "2025-10-01", 200: "2025-11-01"}


def test_command_line_lists_every_job():
    from tokoflow.__main__ import jobs
    names = set(jobs())
    assert {"rfm", "turnover_report", "segment_customers", "checkout", "upsert_customers",
            "ingest_sales", "rfm_refresh", "export_reports"} <= names
    assert all(fn.__doc__ for fn in jobs().values())
