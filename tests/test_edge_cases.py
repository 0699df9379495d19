"""Cases at the edge: too few buyers, line ends in form values, backslashes in searches, spaces in exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tokoflow.functions.rules import COLOR_PATTERN, EMAIL_PATTERN
from tokoflow.functions.text import contains_ci
from tokoflow.plans import segmentation
from tokoflow.sources.sinks import CSV_OPTIONS, export_report


@pytest.mark.parametrize("buyers", [0, 2])
def test_too_few_buyers(spark, small_dir, tmp_path, buyers):
    for name in ("customers", "customer_segments", "segment_memberships", "promotions"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    sales = spark.read.parquet(os.path.join(small_dir, "pos_transactions.parquet"))
    known = [r[0] for r in sales.where("customer_id between 2 and 99").select("customer_id").distinct()
             .orderBy("customer_id").limit(buyers).collect()]
    sales.where(F.col("customer_id").isin(known)).write.parquet(str(tmp_path / "pos_transactions.parquet"))
    for job in (segmentation.segment_customers, segmentation.segmentation_table, segmentation.segment_and_profile):
        out = tmp_path / job.__name__
        assert job(spark, str(tmp_path), str(out)).count() == 0
        assert not out.exists()
    for job in (segmentation.assign_memberships, segmentation.membership_changes):
        assert job(spark, str(tmp_path)).count() == 0


def test_values_ending_in_a_line_break(spark):
    row = spark.createDataFrame([("a@b.co\n", "#abc\n", "a@b.co", "#abc")], "e string, c string, e2 string, c2 string") \
        .select(*[F.col(c).rlike(p) for c, p in (("e", EMAIL_PATTERN), ("c", COLOR_PATTERN),
                                                 ("e2", EMAIL_PATTERN), ("c2", COLOR_PATTERN))]).first()
    assert list(row) == [False, False, True, True]


def test_backslash_is_an_ordinary_character(spark):
    names = spark.createDataFrame([("a\\b",), ("ab",), ("A\\Bc",)], "name string")
    assert sorted(r[0] for r in names.where(contains_ci(F.col("name"), "a\\b")).collect()) == ["A\\Bc", "a\\b"]


def test_csv_export_keeps_values(spark, tmp_path):
    rows = [(" spaced ", 'say "hi"'), ("a,b", "line\nbreak")]
    path = str(tmp_path / "report")
    assert export_report(spark.createDataFrame(rows, "a string, b string"), path, "csv") == 2
    back = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
