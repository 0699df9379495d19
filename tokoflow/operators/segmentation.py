"""Segment customers: RFM features, K-Means, ranked clusters named after segments.

The flow is: buyers' RFM features (one shuffle by customer), population
z-scores (a one-row statistics broadcast), K-Means (MLlib; only centroids
reach the driver), ranking of clusters by mean spend (k rows), and a label
per rank from the existing segments (k rows). The features are written
once as a Parquet stage in the checkpoint folder before clustering, so the
many K-Means passes read them instead of recomputing them from sales.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, ntz, whole_days
from ..session import materialize
from . import clustering, segments
from .sales import distinct_sales, rfm

NEW_CUSTOMER_DESCRIPTION = "Pelanggan yang belum pernah melakukan transaksi"
NEW_CUSTOMER_COLOR = "#17a2b8"


def buyer_features(tx: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """RFM of customers present in ``customers`` that have a timed sale.

    Merged, as a broadcast would send every customer id through the driver.
    """
    return (rfm(tx, as_of).join(customers.select("customer_id").hint("merge"), "customer_id", "left_semi")
            .select("customer_id", "recency", "frequency", "monetary"))


def scaled_buyers(tx: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Buyer features with population z-scores, staged once for the repeated K-Means passes."""
    return materialize(clustering.standardize(buyer_features(tx, customers, as_of)), "scaled_buyers")


@dataclass
class RankedClusters:
    ranked: DataFrame          # buyers with features, cluster and cluster_rank
    fit: clustering.Clustering
    buyers: int


def cluster_buyers(scaled: DataFrame, k: int, starts: int = 10, seed: int = 42,
                   method: str = "mllib") -> RankedClusters:
    """K-Means on the z-scores, clusters ranked by mean spend (0 = highest).

    ``method`` is ``mllib`` (best of ``starts`` MLlib runs) or ``lloyd``
    (one deterministic run started from buyers spread along (spend, id)).
    """
    fit = clustering.kmeans(scaled, clustering.SCALED, k, starts=starts, seed=seed, method=method,
                            order=["monetary", "customer_id"])
    ranks = clustering.rank_clusters(fit.assigned, "cluster", "monetary")
    ranked = fit.assigned.join(F.broadcast(ranks), "cluster")
    return RankedClusters(ranked, fit, scaled.count())


@dataclass
class SegmentAssignment:
    result: DataFrame          # one row per customer
    memberships: DataFrame     # the new membership table
    segments: DataFrame        # the segment table after the run


def assign_segments(customers: DataFrame, existing: DataFrame, clusters: RankedClusters,
                    k: int, assigned_at) -> SegmentAssignment:
    """Name ranked clusters after segments and put non-buyers in New Customer.

    Labels follow the rank rule of :func:`segments.label_segments`; each
    used segment's description is rewritten from its cluster's means;
    'New Customer' is created only if some customer needs it and no
    segment has that name.
    """
    spark = customers.sparkSession
    labels = segments.label_segments(existing, ks=(k,)).drop("k").collect()  # k rows
    by_rank = {r["cluster_rank"]: r for r in labels}
    means = segments.describe_segments(
        clusters.ranked.select("cluster_rank", "recency", "frequency", "monetary"), "cluster_rank") \
        .where(F.col("style") == "dashboard").collect()                        # k rows
    description = {r["cluster_rank"]: r["description"] for r in means}

    non_buyers = customers.select("customer_id").join(
        clusters.ranked.select("customer_id").hint("merge"), "customer_id", "left_anti")
    need_new = non_buyers.limit(1).count() > 0
    existing_rows = existing.collect()   # the segment dimension: a handful of rows
    max_id = max([r["segment_id"] for r in existing_rows] + [r["segment_id"] for r in labels] + [0])
    new_customer_id = next((r["segment_id"] for r in sorted(labels, key=lambda r: r["cluster_rank"])
                            if r["segment_name"] == segments.NEW_CUSTOMER), None)
    if new_customer_id is None:
        new_customer_id = min((r["segment_id"] for r in existing_rows
                               if r["segment_name"] == segments.NEW_CUSTOMER), default=None)
    create_new_customer = need_new and new_customer_id is None
    if create_new_customer:
        new_customer_id = max_id + 1

    # The segment table after the run (small: existing segments plus at most k + 1).
    updated = {r["segment_id"]: dict(r.asDict()) for r in existing_rows}
    for rank in sorted(by_rank):
        label = by_rank[rank]
        row = updated.setdefault(label["segment_id"], {
            "segment_id": label["segment_id"], "segment_name": label["segment_name"],
            "description": None, "color": label["color"], "created_at": None})
        row["color"] = label["color"]
        row["description"] = description.get(rank, row["description"])
    if create_new_customer:
        updated[new_customer_id] = {"segment_id": new_customer_id, "segment_name": segments.NEW_CUSTOMER,
                                    "description": NEW_CUSTOMER_DESCRIPTION,
                                    "color": NEW_CUSTOMER_COLOR, "created_at": None}
    segment_schema = existing.schema
    new_segments = spark.createDataFrame(
        [tuple(row.get(f.name) for f in segment_schema.fields) for row in updated.values()], segment_schema)

    label_df = spark.createDataFrame(
        [(r["cluster_rank"], r["segment_id"], r["segment_name"]) for r in labels],
        "cluster_rank int, segment_id bigint, segment_name string")
    buyers = (clusters.ranked.join(F.broadcast(label_df), "cluster_rank")
              .select("customer_id", "segment_id", "segment_name", "cluster_rank",
                      "recency", "frequency", "monetary"))
    others = non_buyers.select(
        "customer_id", F.lit(new_customer_id).cast("bigint").alias("segment_id"),
        F.lit(segments.NEW_CUSTOMER).alias("segment_name"),
        F.lit(None).cast("int").alias("cluster_rank"), F.lit(-1).cast("bigint").alias("recency"),
        F.lit(0).cast("bigint").alias("frequency"), F.lit(0).cast("decimal(22,2)").alias("monetary"))
    result = materialize(buyers.unionByName(others), "segment_assignment")
    memberships = result.select("customer_id", "segment_id",
                                F.lit(str(assigned_at)).cast("timestamp_ntz").alias("assigned_at"))
    return SegmentAssignment(result, memberships, new_segments)


def tier_segments(existing: DataFrame, clusters: RankedClusters, k: int) -> tuple[DataFrame, DataFrame]:
    """The batch script's variant: tiers found or created by exact name.

    Returns (buyers with their tier's segment id and name, the segment
    table after the run). A found tier takes the tier colour and a new
    description either way.
    """
    spark = existing.sparkSession
    tiers = segments.label_tiers(existing, ks=(k,)).collect()             # k rows
    means = segments.describe_segments(
        clusters.ranked.select("cluster_rank", "recency", "frequency", "monetary"), "cluster_rank") \
        .where(F.col("style") == "script").collect()
    description = {r["cluster_rank"]: r["description"] for r in means}
    existing_rows = existing.collect()   # the segment dimension: a handful of rows
    updated = {r["segment_id"]: dict(r.asDict()) for r in existing_rows}
    by_name = {}
    for r in sorted(existing_rows, key=lambda r: r["segment_id"]):
        by_name.setdefault(r["segment_name"], r["segment_id"])
    next_id = max([r["segment_id"] for r in existing_rows] + [0])
    rank_to_segment = []
    for tier in sorted(tiers, key=lambda r: r["cluster_rank"]):
        seg_id = by_name.get(tier["segment_name"])
        if seg_id is None:
            next_id += 1
            seg_id = next_id
            by_name[tier["segment_name"]] = seg_id
            updated[seg_id] = {"segment_id": seg_id, "segment_name": tier["segment_name"],
                               "description": None, "color": None, "created_at": None}
        updated[seg_id]["color"] = tier["color"]
        updated[seg_id]["description"] = description.get(tier["cluster_rank"], updated[seg_id]["description"])
        rank_to_segment.append((tier["cluster_rank"], seg_id, tier["segment_name"]))
    schema = existing.schema
    new_segments = spark.createDataFrame(
        [tuple(row.get(f.name) for f in schema.fields) for row in updated.values()], schema)
    label_df = spark.createDataFrame(rank_to_segment, "cluster_rank int, segment_id bigint, segment_name string")
    return clusters.ranked.join(F.broadcast(label_df), "cluster_rank"), new_segments


# A new fit is due once new buyers are this share of the buyers of the last
# run, or lie this many times as far (in mean squared distance) from their
# cluster means as those did.
REFIT_SHARE = 0.2
REFIT_DISTANCE = 2.0


def segmentation_model(clusters: RankedClusters, assigned: DataFrame) -> DataFrame:
    """What later assignments need of a run, one row per cluster rank.

    Holds the cluster's mean of the scaled features (``center``) with its
    buyers and their mean squared distance, its segment, and the feature means
    and deviations that scaling used. ``assigned`` is the run's result.
    """
    ranked = clusters.ranked
    scaling = ranked.agg(*[F.avg(F.col(name).cast("double")).alias(f"{name}_mean") for name in clustering.FEATURES],
                         *[F.stddev_pop(F.col(name).cast("double")).alias(f"{name}_deviation")
                           for name in clustering.FEATURES]).first()
    variance = sum((F.var_pop(name) for name in clustering.SCALED), F.lit(0.0))
    labels = assigned.where("cluster_rank is not null").select("cluster_rank", "segment_id", "segment_name").distinct()
    return (ranked.groupBy("cluster_rank").agg(F.array(*[F.avg(name) for name in clustering.SCALED]).alias("center"),
                                               F.count(F.lit(1)).alias("buyers"), variance.alias("distance"))
            .join(labels, "cluster_rank").withColumns({name: F.lit(value) for name, value in scaling.asDict().items()}))


def assign_by_model(features: DataFrame, model: DataFrame) -> DataFrame:
    """Buyers with the rank and segment of the nearest stored cluster mean, and their squared distance to it."""
    rows = model.orderBy("cluster_rank").collect()   # k rows
    scaled = features
    for name, out in zip(clustering.FEATURES, clustering.SCALED):
        mean, deviation = rows[0][f"{name}_mean"], rows[0][f"{name}_deviation"]
        scaled = scaled.withColumn(out, (F.col(name).cast("double") - mean) / deviation if deviation else F.lit(0.0))
    ranked = clustering.nearest(scaled, clustering.SCALED, [r["center"] for r in rows], "cluster_rank")
    return ranked.withColumnRenamed("_d2", "distance").drop(*clustering.SCALED) \
        .join(F.broadcast(model.select("cluster_rank", "segment_id", "segment_name")), "cluster_rank")


def refit_report(model: DataFrame, new_buyers: DataFrame) -> DataFrame:
    """One row: how many buyers are new, how far they lie from the stored clusters, and whether a new fit is due."""
    before = model.agg(F.sum("buyers").alias("buyers"),
                       (F.sum(F.col("buyers") * F.col("distance")) / F.sum("buyers")).alias("distance")).first()
    distance = F.coalesce(F.avg("distance"), F.lit(0.0))
    due = (F.count(F.lit(1)) > REFIT_SHARE * before["buyers"]) | (distance > REFIT_DISTANCE * before["distance"])
    return new_buyers.agg(F.lit(before["buyers"]).alias("buyers"), F.count(F.lit(1)).alias("new_buyers"),
                          F.lit(before["distance"]).alias("distance"), distance.alias("new_distance"),
                          due.alias("refit_due"))


def buyers_at_month_ends(tx: DataFrame, customers: DataFrame, first, last) -> DataFrame:
    """Recency, frequency and spend of every buyer as of the first of each month from ``first`` to ``last``.

    Only sales before that day count. Sales are summed per customer and
    month; running totals over those few rows then hold until the month of
    the customer's next purchase, so no sale is read once per month end.
    """
    timed = tx.where(F.col("customer_id").isNotNull() & (F.col("created_at") < ntz(as_date(last))))
    monthly = (distinct_sales(timed, "transaction_id", "customer_id", "total_amount", "created_at")
               .join(customers.select("customer_id"), "customer_id", "left_semi")
               .groupBy("customer_id", F.trunc("created_at", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("spent"), F.max("created_at").alias("at")))
    line = Window.partitionBy("customer_id").orderBy("month")
    held = monthly.select(
        "customer_id", F.sum("n").over(line).alias("frequency"),
        F.sum("spent").over(line).cast("decimal(22,2)").alias("monetary"), F.max("at").over(line).alias("at"),
        F.greatest(F.add_months("month", 1), F.lit(as_date(first))).alias("start"),
        F.coalesce(F.lead("month").over(line), F.lit(as_date(last))).alias("end")).where("start <= end")
    months = F.sequence("start", "end", F.expr("interval 1 month"))
    return held.withColumn("as_of", F.explode(months)).select(
        "as_of", "customer_id", whole_days(F.col("at"), F.col("as_of").cast("timestamp_ntz")).alias("recency"),
        "frequency", "monetary")


def segment_history(features: DataFrame, k: int) -> DataFrame:
    """Buyers scaled, clustered and ranked by spend afresh at each ``as_of``, with the rank one month earlier.

    Days with fewer than k buyers are left out.
    """
    scaling = features.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("_buyers"),
        *[F.avg(F.col(name).cast("double")).alias(f"_mean_{name}") for name in clustering.FEATURES],
        *[F.stddev_pop(F.col(name).cast("double")).alias(f"_sd_{name}") for name in clustering.FEATURES]).where(F.col("_buyers") >= k)
    scaled = features.join(F.broadcast(scaling), "as_of").select(*features.columns, *[
        F.when(F.col(f"_sd_{name}") > 0, (F.col(name).cast("double") - F.col(f"_mean_{name}")) / F.col(f"_sd_{name}"))
        .otherwise(0.0).alias(out) for name, out in zip(clustering.FEATURES, clustering.SCALED)])
    clustered = clustering.kmeans_by_group(materialize(scaled, "month_end_buyers"), "as_of", clustering.SCALED, k, "monetary")
    richest = Window.partitionBy("as_of").orderBy(F.col("mean").desc(), "cluster")
    ranks = clustered.groupBy("as_of", "cluster").agg(F.avg("monetary").alias("mean")) \
        .select("as_of", "cluster", (F.row_number().over(richest) - 1).cast("int").alias("cluster_rank"))
    earlier = Window.partitionBy("customer_id").orderBy("as_of")
    return clustered.join(F.broadcast(ranks), ["as_of", "cluster"]).select(
        *features.columns, "cluster_rank", F.lag("cluster_rank").over(earlier).alias("previous_rank"))
