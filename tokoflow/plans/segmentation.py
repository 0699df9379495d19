"""Segmentation jobs: scale, cluster, rank, label, and replace memberships.

``segment_customers`` and ``segmentation_table`` record their outcome:
the new membership table and the updated segment table are written as one
snapshot under ``out_dir`` (or a new run folder under the session's
checkpoint folder) and published last. The returned DataFrame is read back
from that snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import ntz
from ..operators import clustering, segmentation
from ..session import materialize, new_run_dir
from ..sources.sinks import publish_snapshot, read_current
from ..sources.tables import Tables
from .reports import AS_OF

# When the shop last segmented its customers, and the month ends it looks back on.
LAST_RUN = "2025-09-01 00:00:00"
MONTH_ENDS = ("2024-02-01", "2025-12-01")

RESULT_SCHEMA = ("customer_id bigint, segment_id bigint, segment_name string, cluster_rank int, "
                 "recency bigint, frequency bigint, monetary decimal(22,2)")


def standardize_rfm(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Population z-scores of buyers' recency, frequency and spend."""
    t = Tables(spark, tables_dir)
    return clustering.standardize(segmentation.buyer_features(t.pos_transactions, t.customers, as_of)) \
        .select("customer_id", *[F.round(c, 9).alias(c) for c in clustering.SCALED])


def _clusters(spark: SparkSession, tables_dir: str, as_of, k: int,
              method: str = "mllib") -> segmentation.RankedClusters:
    t = Tables(spark, tables_dir)
    return segmentation.cluster_buyers(segmentation.scaled_buyers(t.pos_transactions, t.customers, as_of), k,
                                       method=method)


def _clusters_if_enough(spark: SparkSession, tables_dir: str, as_of, k: int,
                        method: str = "mllib") -> segmentation.RankedClusters | None:
    """Clusters of the buyers, or None when there are fewer than k of them."""
    t = Tables(spark, tables_dir)
    scaled = segmentation.scaled_buyers(t.pos_transactions, t.customers, as_of)
    return segmentation.cluster_buyers(scaled, k, method=method) if scaled.count() >= k else None


def kmeans_rfm(spark: SparkSession, tables_dir: str, as_of=AS_OF, k: int = 3,
               method: str = "mllib") -> DataFrame:
    """Buyers' cluster labels: best of ten MLlib starts, or one deterministic Lloyd run."""
    return _clusters(spark, tables_dir, as_of, k, method).fit.assigned.select("customer_id", "cluster")


def cluster_means(spark: SparkSession, tables_dir: str, as_of=AS_OF, k: int = 3,
                  method: str = "mllib") -> DataFrame:
    """Per cluster rank: buyers and their mean unscaled recency, frequency and spend."""
    return clustering.cluster_means(_clusters(spark, tables_dir, as_of, k, method).ranked)


def kmeans_k_sweep(spark: SparkSession, tables_dir: str, as_of=AS_OF, ks=(3, 4, 5)) -> DataFrame:
    """Inertia, exact silhouette and smallest cluster for each k."""
    t = Tables(spark, tables_dir)
    scaled = segmentation.scaled_buyers(t.pos_transactions, t.customers, as_of)
    fits = {k: clustering.kmeans(scaled, clustering.SCALED, k) for k in ks}
    labelled = scaled
    for k, fit in fits.items():
        labelled = clustering.nearest(labelled, clustering.SCALED, fit.centers, f"cluster_{k}").drop("_d2")
    scores = clustering.silhouettes(labelled, "customer_id", [f"cluster_{k}" for k in fits], clustering.SCALED)
    rows = [(k, fit.inertia, score, min(fit.sizes)) for (k, fit), score in zip(fits.items(), scores)]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double, smallest bigint")


def _single_segment_points(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Scaled buyers with exactly one membership of an existing segment, that segment as cluster."""
    t = Tables(spark, tables_dir)
    scaled = clustering.standardize(segmentation.buyer_features(t.pos_transactions, t.customers, as_of))
    single = (t.segment_memberships.select("customer_id", "segment_id")
              .join(t.customer_segments.select("segment_id"), "segment_id", "left_semi")
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("segment_id").alias("segment_id"))
              .where("_n = 1").drop("_n"))
    return scaled.join(single, "customer_id")


def silhouette_score(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Exact mean silhouette of the current segments in scaled RFM space."""
    points = _single_segment_points(spark, tables_dir, as_of)
    return clustering.silhouette(points, "customer_id", "segment_id", clustering.SCALED)


def silhouette_sampled(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                       sample_size: int = clustering.SAMPLE_SIZE) -> DataFrame:
    """Mean silhouette of the current segments, from a fixed sample when large."""
    points = _single_segment_points(spark, tables_dir, as_of)
    return clustering.silhouette_sampled(points, "customer_id", "segment_id", clustering.SCALED,
                                         sample_size=sample_size)


def segmentation_score(spark: SparkSession, tables_dir: str, as_of=AS_OF, k: int = 3) -> DataFrame:
    """Segment the buyers afresh and report how well the new segments separate.

    One row per cluster rank with its buyers, their mean features and
    silhouette, and the silhouette over all buyers. Empty with fewer than k buyers.
    """
    clusters = _clusters_if_enough(spark, tables_dir, as_of, k)
    if clusters is None:
        return spark.createDataFrame([], "cluster_rank int, customers bigint, recency_mean double, "
                                         "frequency_mean double, monetary_mean double, silhouette double, "
                                         "score double")
    separation = clustering.silhouette_by_cluster(clusters.ranked, "customer_id", "cluster_rank", clustering.SCALED)
    everyone = Window.partitionBy()   # over k rows
    return (clustering.cluster_means(clusters.ranked).join(separation, "cluster_rank", "left")
            .withColumn("score", F.sum(F.col("silhouette") * F.col("customers")).over(everyone)
                        / F.sum("customers").over(everyone)))


def _assignment(spark: SparkSession, tables_dir: str, as_of, k: int, method: str = "mllib"):
    t = Tables(spark, tables_dir)
    clusters = _clusters_if_enough(spark, tables_dir, as_of, k, method)
    if clusters is None:
        return None
    return segmentation.assign_segments(t.customers, t.customer_segments, clusters, k, as_of)


def assign_memberships(spark: SparkSession, tables_dir: str, as_of=AS_OF, k: int = 3) -> DataFrame:
    """One segment per customer from a fresh ranking (no tables are written)."""
    done = _assignment(spark, tables_dir, as_of, k)
    if done is None:
        return spark.createDataFrame([], "customer_id bigint, segment_id bigint, is_buyer boolean")
    return done.result.select("customer_id", "segment_id",
                              F.col("cluster_rank").isNotNull().alias("is_buyer"))


def membership_changes(spark: SparkSession, tables_dir: str, as_of=AS_OF, k: int = 3) -> DataFrame:
    """Customers' current segments against the segment a run now would give them."""
    t = Tables(spark, tables_dir)
    done = _assignment(spark, tables_dir, as_of, k)
    if done is None:
        return spark.createDataFrame(
            [], "customer_id bigint, old_segments array<bigint>, new_segment_id bigint, changed boolean")
    old = (t.segment_memberships.select("customer_id", "segment_id")
           .join(t.customer_segments.select("segment_id"), "segment_id", "left_semi")
           .groupBy("customer_id").agg(F.sort_array(F.collect_list("segment_id")).alias("old_segments")))
    empty = F.array().cast("array<bigint>")
    return (done.result.select("customer_id", F.col("segment_id").alias("new_segment_id"))
            .join(old, "customer_id", "left")
            .select("customer_id", F.coalesce("old_segments", empty).alias("old_segments"),
                    "new_segment_id",
                    (F.coalesce("old_segments", empty) != F.array(F.col("new_segment_id"))).alias("changed")))


def segment_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      as_of=AS_OF, k: int = 3, method: str = "mllib") -> DataFrame:
    """Run the segmentation and replace all memberships as one snapshot.

    With fewer than k buyers nothing is written and the result is empty.
    """
    done = _assignment(spark, tables_dir, as_of, k, method)
    if done is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out_dir = out_dir or new_run_dir(spark, "segment_customers")
    publish_snapshot(out_dir, {"segment_assignment": done.result,
                               "segment_memberships": done.memberships,
                               "customer_segments": done.segments})
    return read_current(spark, out_dir, "segment_assignment")


def segmentation_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       as_of=AS_OF, k: int = 3) -> DataFrame:
    """The batch script: tier buyers, find or create tier segments, replace memberships."""
    t = Tables(spark, tables_dir)
    clusters = _clusters_if_enough(spark, tables_dir, as_of, k)
    if clusters is None:
        return spark.createDataFrame([], "customer_id bigint, name string, recency bigint, "
                                         "frequency bigint, monetary decimal(22,2), segment_name string")
    tiered, new_segments = segmentation.tier_segments(t.customer_segments, clusters, k)
    table = (tiered.join(t.customers.select("customer_id", "name"), "customer_id")
             .select("customer_id", "name", "recency", "frequency", "monetary", "segment_name"))
    memberships = tiered.select("customer_id", "segment_id",
                                F.lit(str(as_of)).cast("timestamp_ntz").alias("assigned_at"))
    out_dir = out_dir or new_run_dir(spark, "segmentation_table")
    publish_snapshot(out_dir, {"segmentation_table": table, "segment_memberships": memberships,
                               "customer_segments": new_segments})
    return read_current(spark, out_dir, "segmentation_table") \
        .orderBy(F.col("monetary").desc(), F.col("customer_id"))


def segment_and_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        as_of=AS_OF, k: int = 3) -> DataFrame:
    """Segment all customers, then profile the new segments.

    Runs :func:`segment_customers` (which publishes the new memberships and
    segment descriptions) and returns the per-segment RFM profile over the
    published memberships.
    """
    from ..operators import segments

    out_dir = out_dir or new_run_dir(spark, "segment_and_profile")
    t = Tables(spark, tables_dir)
    if segment_customers(spark, tables_dir, out_dir, as_of, k).isEmpty():
        # Too few buyers to segment: nothing was published and there is nothing to profile.
        return segments.segment_profile(segments.member_rfm(
            t.segment_memberships, t.customer_segments, t.customers, t.pos_transactions, as_of)).limit(0)
    members = segments.member_rfm(read_current(spark, out_dir, "segment_memberships"),
                                  read_current(spark, out_dir, "customer_segments"),
                                  t.customers, t.pos_transactions, as_of)
    return segments.segment_profile(members)


def segment_new_buyers(spark: SparkSession, tables_dir: str, out_dir: str | None = None, last_run=LAST_RUN,
                       as_of=AS_OF, k: int = 3) -> DataFrame:
    """Give customers who first bought after the last run their segment from its stored model.

    The last run's model is stored first and then only read. Publishes the
    memberships with the new buyers in their segments, and ``refit_report``,
    which says whether a new fit is due. Empty if the last run had fewer than k buyers.
    """
    t = Tables(spark, tables_dir)
    scaled = segmentation.scaled_buyers(t.pos_transactions.where(F.col("created_at") < ntz(last_run)), t.customers, last_run)
    if scaled.count() < k:
        return spark.createDataFrame([], "customer_id bigint, is_new boolean, recency bigint, frequency bigint, "
                                         "monetary decimal(22,2), cluster_rank int, segment_id bigint, segment_name string")
    clusters = segmentation.cluster_buyers(scaled, k)
    run = segmentation.assign_segments(t.customers, t.customer_segments, clusters, k, last_run)
    out_dir = out_dir or new_run_dir(spark, "segment_new_buyers")
    publish_snapshot(out_dir, {"segmentation_model": segmentation.segmentation_model(clusters, run.result),
                               "segment_assignment": run.result, "segment_memberships": run.memberships,
                               "customer_segments": run.segments})

    model, old = (read_current(spark, out_dir, name) for name in ("segmentation_model", "segment_assignment"))
    memberships = read_current(spark, out_dir, "segment_memberships")
    buyers = old.where("cluster_rank is not null")
    features = segmentation.buyer_features(t.pos_transactions, t.customers, as_of).join(buyers, "customer_id", "left_anti")
    new = materialize(segmentation.assign_by_model(features, model), "new_buyers")
    columns = ["customer_id", "is_new", "recency", "frequency", "monetary", "cluster_rank", "segment_id", "segment_name"]
    moved = new.select("customer_id", "segment_id", ntz(as_of).alias("assigned_at"))
    publish_snapshot(out_dir, {
        "buyers": buyers.withColumn("is_new", F.lit(False)).select(columns)
                        .unionByName(new.withColumn("is_new", F.lit(True)).select(columns)),
        "segment_memberships": memberships.join(moved, "customer_id", "left_anti").unionByName(moved),
        "segmentation_model": model, "refit_report": segmentation.refit_report(model, new)})
    return read_current(spark, out_dir, "buyers")


def segment_history(spark: SparkSession, tables_dir: str, first=MONTH_ENDS[0], last=MONTH_ENDS[1], k: int = 3) -> DataFrame:
    """Segment the buyers as they stood at every past month end, to show who rises and who falls."""
    t = Tables(spark, tables_dir)
    return segmentation.segment_history(
        segmentation.buyers_at_month_ends(t.pos_transactions, t.customers, first, last), k)
