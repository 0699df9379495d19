"""Snapshots and monthly appends on a folder named by a URI."""

from __future__ import annotations

from tokoflow.sources.sinks import append_by_month, current_snapshot, publish_snapshot, read_current


def test_last_published_snapshot_is_current(spark, tmp_path):
    root = tmp_path.as_uri()
    assert current_snapshot(spark, root) is None
    for rows in (3, 5):
        publish_snapshot(root, {"numbers": spark.range(rows)})
        assert read_current(spark, root, "numbers").count() == rows


def test_appending_twice_adds_nothing(spark, tmp_path):
    path = (tmp_path / "sales").as_uri()
    sales = spark.range(20).selectExpr("id", "add_months(date'2025-01-01', int(id % 3)) AS sale_month")
    for _ in range(2):
        append_by_month(sales, path, "id")
        assert spark.read.parquet(path).count() == 20
