"""The distributed window helpers equal plain single-machine computations."""

from __future__ import annotations

import hypothesis.strategies as st
from hypothesis import given, settings
from pyspark.sql import functions as F

from tokoflow.operators.windows import numbered, running_totals


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "B", " c", "é"])),
                          st.integers(0, 5)), min_size=0, max_size=60))
def test_numbered_equals_sorted_positions(spark, rows):
    df = spark.createDataFrame([(i, name, v) for i, (name, v) in enumerate(rows)],
                               "id long, name string, v int").repartition(5)
    got = {r["id"]: r["position"] for r in
           numbered(df, [F.col("name").asc_nulls_last(), F.col("v").desc(), F.col("id")]).collect()}
    keyed = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or "", -rows[i][1], i))
    assert got == {i: p + 1 for p, i in enumerate(keyed)}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 30), st.integers(-5, 9)), min_size=1, max_size=60))
def test_running_totals_equal_plain_running_sums(spark, rows):
    # key, time (bucketed by tens), value; order within a key is (time, id).
    df = spark.createDataFrame([(i, k, t, t // 10, v) for i, (k, t, v) in enumerate(rows)],
                               "id long, k int, t int, bucket int, v int").repartition(4)
    got = {r["id"]: (r["total"], r["count"]) for r in
           running_totals(df, ["k"], "bucket", [F.col("t"), F.col("id")],
                          {"total": F.col("v"), "count": F.lit(1)}).collect()}
    expect = {}
    for i, (k, t, v) in enumerate(rows):
        earlier = [(v2, 1) for j, (k2, t2, v2) in enumerate(rows) if k2 == k and (t2, j) <= (t, i)]
        expect[i] = (sum(e[0] for e in earlier), len(earlier))
    assert got == expect
