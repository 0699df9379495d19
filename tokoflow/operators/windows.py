"""Window patterns that stay distributed when one key is very large.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task;
with one customer or product holding a large share of all rows that task
becomes the job. The helpers here split each key into buckets (for example
days of its timeline): totals per bucket are aggregated with map-side
combining, a prefix over the few buckets of each key gives what came
before a bucket, and only one bucket's rows are ever ordered in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def running_totals(df: DataFrame, keys: list[str], bucket: str, order: list[Column],
                   values: dict[str, Column]) -> DataFrame:
    """Add running sums (``out`` -> value) within ``keys`` in bucket-then-``order`` order.

    ``bucket`` names a column whose ascending order agrees with ``order``
    (rows of an earlier bucket always come first). Sums include the
    current row.
    """
    names = list(values)
    tagged = df.select("*", *[values[n].alias(f"_v_{n}") for n in names])
    per_bucket = tagged.groupBy(*keys, bucket).agg(*[F.sum(f"_v_{n}").alias(f"_b_{n}") for n in names])
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*keys, bucket, *[
        F.coalesce(F.sum(f"_b_{n}").over(earlier), F.lit(0)).alias(f"_p_{n}") for n in names])
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.select("*", *[F.sum(f"_v_{n}").over(within).alias(f"_w_{n}") for n in names]) \
        .join(before, [*keys, bucket])
    for n in names:
        out = out.withColumn(n, F.col(f"_p_{n}") + F.col(f"_w_{n}"))
    return out.drop(*[f"_{t}_{n}" for n in names for t in ("v", "w", "p")])


def running_total(df: DataFrame, keys: list[str], bucket: str, order: list[Column],
                  value: Column, out: str) -> DataFrame:
    """One running sum; see :func:`running_totals`."""
    return running_totals(df, keys, bucket, order, {out: value})


def numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order`` over all rows.

    The rows are range-sorted across tasks, tagged with their partition and
    offset inside it, and written once to the checkpoint folder so that the
    per-partition counts and the rows agree. A prefix over the partition
    counts (one row per partition) gives each partition's first position.
    """
    staged = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(F.col("_mid"), 33)
    counts = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    low_bits = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (staged.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, (F.col("_offset") + low_bits + 1).cast("int"))
            .drop("_mid", "_part", "_offset"))
