"""Retention, distinct customers of periods, products by segment, and merged customers."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tokoflow.functions.text import any_contains_ci
from tokoflow.operators import customers, products
from tokoflow.plans import maintenance, reports
from tokoflow.sources.sinks import read_current
from tokoflow.sources.tables import SCHEMAS, Tables

from .compare import assert_same_rows
from .conftest import duck_for

CASES = [
    (reports.customer_retention, customers.CUSTOMER_RETENTION_SQL),
    (reports.segment_products, products.SEGMENT_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, odd_dir, job, sql):
    for folder in (tables_dir, odd_dir):
        assert_same_rows(job(spark, folder), duck_for(folder), sql)


def test_retention_lists_months_without_buyers(spark):
    rows = [(1, 1, None, Decimal(5), None, None, None, dt.datetime(2025, 1, 31, 23, 59)),
            (1, 1, None, Decimal(5), None, None, None, dt.datetime(2025, 1, 31, 23, 59)),
            (2, 1, None, Decimal(7), None, None, None, dt.datetime(2025, 3, 1)),
            (3, None, None, Decimal(9), None, None, None, dt.datetime(2025, 4, 1))]
    got = customers.customer_retention(spark.createDataFrame(rows, SCHEMAS["pos_transactions"])).orderBy("months_later")
    assert [tuple(r)[1:] for r in got.collect()] == [(0, 1, 1, 1.0, 5), (1, 1, 0, 0.0, 0), (2, 1, 1, 1.0, 7)]


def test_period_customers_from_daily_summaries(spark, tables_dir):
    by_period = defaultdict(set)
    sales = Counter()
    rows = Tables(spark, tables_dir).pos_transactions.where("created_at is not null") \
        .select("transaction_id", "customer_id", "created_at").distinct().collect()
    for r in rows:
        day = r.created_at.date().replace(day=1)
        for key in (("month", day), ("quarter", day.replace(month=(day.month - 1) // 3 * 3 + 1)),
                    ("year", day.replace(month=1))):
            sales[key] += 1
            by_period[key] |= {r.customer_id} - {None}
    got = {(r.period, r.first_day): (r.transactions, r.customers_approx)
           for r in reports.period_customers(spark, tables_dir).collect()}
    assert got == {key: (sales[key], len(by_period[key])) for key in sales}


def test_many_customers_are_estimated_within_bounds(spark):
    tx = spark.range(200_000).selectExpr("id transaction_id", "id % 100000 customer_id",
                                         "timestamp_ntz'2025-01-01' + make_interval(0,0,0,cast(id % 90 as int)) created_at")
    rows = customers.period_customers(customers.daily_customers(tx)).where("period != 'month'").collect()
    assert len(rows) == 2 and all(abs(r.customers_approx - 100_000) < 5_000 for r in rows)


def test_index_equals_a_search_of_the_updated_table(spark, tables_dir, odd_dir, tmp_path):
    terms = [*maintenance.SEARCH_TERMS, "sari", "%", "a\\b", "6281", "@example.com"]
    for folder in (tables_dir, odd_dir):
        name = folder.rsplit("/", 1)[1]
        maintenance.upsert_customers(spark, folder, str(tmp_path / f"edits-{name}"))
        purged = {r.customer_id for r in maintenance.purge_customers(spark, folder).where("outcome = 'deleted'").collect()}
        table = read_current(spark, str(tmp_path / f"edits-{name}"), "customers").where(~F.col("customer_id").isin(purged))
        got = defaultdict(list)
        for r in maintenance.search_index(spark, folder, str(tmp_path / f"index-{name}"), terms).orderBy("position").collect():
            got[r.term].append((r.position, r.name, r.phone, r.email, r.matches))
        for term in terms:
            rows = table.where(any_contains_ci([F.col(c) for c in ("name", "phone", "email")], term)).collect() if term else []
            rows.sort(key=lambda r: [(v is not None, v or "") for v in (r.name, r.phone, r.email)])
            assert got[term] == [(i, r.name, r.phone, r.email or "-", len(rows)) for i, r in enumerate(rows[:10], 1)], term
        assert got["SARI"] == got["sari"] and got["@"]


def merged_by_hand(rows):
    """Group customers by repeated passes over all pairs of values."""
    def keys(row):
        digits = "".join(c for c in row.phone or "" if c in "0123456789")
        digits = "0" + digits[2:] if digits.startswith("62") else digits
        mail = (row.email or "").strip().lower()
        return [k for k, ok in ((("p", digits), 9 <= len(digits) <= 15), (("e", mail), mail)) if ok]

    kept = {r.customer_id: r.customer_id for r in rows}
    changed = True
    while changed:
        changed = False
        lowest = {}
        for r in rows:
            for key in keys(r):
                lowest[key] = min(lowest.get(key, r.customer_id), kept[r.customer_id])
        for r in rows:
            best = min([kept[r.customer_id], *[lowest[key] for key in keys(r)]])
            changed |= best != kept[r.customer_id]
            kept[r.customer_id] = best
    return kept


def test_merged_customers(spark, tables_dir, odd_dir, tmp_path):
    for folder in (tables_dir, odd_dir):
        out = str(tmp_path / folder.rsplit("/", 1)[1])
        t = Tables(spark, folder)
        result = {r.customer_id: r for r in maintenance.merge_customers(spark, folder, out).collect()}
        kept = merged_by_hand(t.customers.collect())
        assert {i: r.kept_id for i, r in result.items()} == kept
        assert any(i != k for i, k in kept.items())
        sales = Counter(r.customer_id for r in t.pos_transactions.select("transaction_id", "customer_id").distinct().collect())
        assert all(r.sales_moved == (sales[i] if r.kept_id != i else 0) for i, r in result.items())
        new = {name: read_current(spark, out, name) for name in ("customers", "pos_transactions", "segment_memberships")}
        assert new["customers"].count() == len(set(kept.values()))
        assert new["pos_transactions"].count() == t.pos_transactions.count()
        merged = [i for i, k in kept.items() if i != k]
        for table in new.values():
            assert table.where(table.customer_id.isin(merged)).isEmpty()
        members = {(kept.get(r.customer_id, r.customer_id), r.segment_id) for r in t.segment_memberships.collect()}
        assert sorted((r.customer_id, r.segment_id) for r in new["segment_memberships"].collect()) == sorted(members)
        assert customers.same_customers(new["customers"]).where("customer_id != kept_id").isEmpty()


def test_customers_merge_through_others(spark):
    """Numbers and addresses made up for the test."""
    rows = [(9, "a", "+62 811-222-333", None), (4, "b", "0811222333", " B@x.id\t"), (7, "c", "12", "b@X.id"),
            (8, "d", "12", ""), (5, "e", None, None)]
    table = spark.createDataFrame(rows, "customer_id long, name string, phone string, email string")
    got = {r.customer_id: r.kept_id for r in customers.same_customers(table).collect()}
    assert got == {9: 4, 4: 4, 7: 4, 8: 8, 5: 5}
