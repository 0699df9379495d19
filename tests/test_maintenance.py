"""Change tables: outcomes equal their SQL statements; the written tables agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tokoflow.operators import maintenance as ops
from tokoflow.plans import maintenance as jobs
from tokoflow.sources.sinks import read_current
from tokoflow.sources.tables import Tables

from .compare import assert_same_rows

CASES = [
    (jobs.upsert_customers, ops.UPSERT_CUSTOMERS_SQL),
    (jobs.upsert_products, ops.UPSERT_PRODUCTS_SQL),
    (jobs.purge_customers, ops.PURGE_CUSTOMERS_SQL),
    (jobs.purge_products, ops.PURGE_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, tables_dir, tmp_path, job, sql):
    assert_same_rows(job(spark, tables_dir, str(tmp_path)), duck, sql)


def test_upsert_writes_customers(spark, tables_dir, tmp_path):
    out = str(tmp_path)
    outcomes = jobs.upsert_customers(spark, tables_dir, out)
    before = Tables(spark, tables_dir).customers
    after = read_current(spark, out, "customers")
    applied = outcomes.where("outcome = 'applied'")
    new_ids = applied.join(before.select("customer_id"), "customer_id", "left_anti").count()
    assert after.count() == before.count() + new_ids
    assert after.select("customer_id").distinct().count() == after.count()
    changed = applied.join(after, "customer_id").join(
        Tables(spark, tables_dir).customer_changes.select("change_id", F.col("phone").alias("p")), "change_id")
    assert changed.where(F.col("phone") != F.col("p")).count() == 0


def test_purge_removes_memberships(spark, tables_dir, tmp_path):
    out = str(tmp_path)
    outcomes = jobs.purge_customers(spark, tables_dir, out)
    gone = outcomes.where("outcome = 'deleted'").select("customer_id").distinct()
    assert read_current(spark, out, "customers").join(gone, "customer_id", "left_semi").count() == 0
    assert read_current(spark, out, "segment_memberships").join(gone, "customer_id", "left_semi").count() == 0
