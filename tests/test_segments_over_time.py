"""New buyers placed by a stored model, and segments at past month ends."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tokoflow.operators import segmentation as ops
from tokoflow.plans import segmentation
from tokoflow.sources.sinks import read_current
from tokoflow.sources.tables import Tables


def sales_by_customer(spark, folder):
    t = Tables(spark, folder)
    known = {r.customer_id for r in t.customers.select("customer_id").collect()}
    sales = defaultdict(list)
    for r in t.pos_transactions.where("created_at is not null") \
            .select("transaction_id", "customer_id", "total_amount", "created_at").distinct().collect():
        if r.customer_id in known:
            sales[r.customer_id].append((r.created_at, r.total_amount))
    return sales


def features(sales, as_of):
    return (as_of - max(at for at, _ in sales)).days, len(sales), sum(amount for _, amount in sales)


def as_points(rows):
    return np.array([[float(v) for v in row] for row in rows])


def test_new_buyers_take_the_nearest_stored_segment(spark, small_dir, tmp_path):
    out = str(tmp_path)
    rows = segmentation.segment_new_buyers(spark, small_dir, out).collect()
    last_run, as_of = dt.datetime(2025, 9, 1), dt.datetime(2025, 12, 1)
    sales = sales_by_customer(spark, small_dir)
    assert sorted(r.customer_id for r in rows) == sorted(sales)
    old, new = [r for r in rows if not r.is_new], [r for r in rows if r.is_new]
    assert new and all(min(sales[r.customer_id])[0] >= last_run for r in new)
    for r in rows:
        until, at = (max(sales[r.customer_id])[0], as_of) if r.is_new else (last_run - dt.timedelta.resolution, last_run)
        counted = [sale for sale in sales[r.customer_id] if sale[0] <= until]
        assert (r.recency, r.frequency, r.monetary) == features(counted, at)

    points = as_points([(r.recency, r.frequency, r.monetary) for r in old])
    mean, deviation = points.mean(0), points.std(0)
    ranks = np.array([r.cluster_rank for r in old])
    centers = np.array([((points - mean) / deviation)[ranks == i].mean(0) for i in range(3)])
    for r in rows:
        z = (as_points([(r.recency, r.frequency, r.monetary)])[0] - mean) / deviation
        distances = ((centers - z) ** 2).sum(1)
        assert distances[r.cluster_rank] <= distances.min() + 1e-9
    assert len({(r.cluster_rank, r.segment_id, r.segment_name) for r in rows}) == 3

    members = {r.customer_id: r.segment_id for r in read_current(spark, out, "segment_memberships").collect()}
    assert len(members) == Tables(spark, small_dir).customers.count()
    assert all(members[r.customer_id] == r.segment_id for r in rows)
    report = read_current(spark, out, "refit_report").first()
    assert (report.buyers, report.new_buyers) == (len(old), len(new))
    assert report.refit_due == (len(new) > 0.2 * len(old) or report.new_distance > 2 * report.distance)


def test_history_at_every_month_end(spark, small_dir):
    days = defaultdict(dict)
    for r in segmentation.segment_history(spark, small_dir).collect():
        days[r.as_of][r.customer_id] = r
    sales = sales_by_customer(spark, small_dir)
    previous = {}
    for month in range(1, 24):
        as_of = dt.datetime(2024 + month // 12, month % 12 + 1, 1)
        past = {c: [s for s in made if s[0] < as_of] for c, made in sales.items()}
        wanted = {c: features(made, as_of) for c, made in past.items() if made}
        rows = days.pop(as_of.date(), {})
        if len(wanted) < 3:
            assert not rows
            continue
        assert {c: (r.recency, r.frequency, r.monetary) for c, r in rows.items()} == wanted
        assert {c: r.previous_rank for c, r in rows.items()} == {c: previous.get(c) for c in rows}
        previous = {c: r.cluster_rank for c, r in rows.items()}
        points = as_points(wanted.values())
        spread = points.std(0)
        z = (points - points.mean(0)) / np.where(spread > 0, spread, 1)
        ranks = np.array([previous[c] for c in wanted])
        assert set(ranks) == {0, 1, 2}
        spend = [points[ranks == i, 2].mean() for i in range(3)]
        assert spend == sorted(spend, reverse=True)
        distances = ((z[:, None] - np.array([z[ranks == i].mean(0) for i in range(3)])) ** 2).sum(2)
        assert (distances[np.arange(len(z)), ranks] <= distances.min(1) + 1e-6).all()
    assert not days


def test_equal_buyers_share_a_cluster(spark):
    rows = spark.range(5).select(F.lit(dt.date(2025, 1, 1)).alias("as_of"), F.col("id").alias("customer_id"),
                                 F.lit(1).cast("bigint").alias("recency"), F.lit(1).cast("bigint").alias("frequency"),
                                 F.lit(5).cast("decimal(22,2)").alias("monetary"))
    assert {r.cluster_rank for r in ops.segment_history(rows, 3).collect()} == {0}
    assert ops.segment_history(rows, 6).isEmpty()
