"""Segment operators: member features, segment reports, labels and promotions.

Segments and promotions are small dimension tables; Spark broadcasts them
by its own size estimate (``spark.sql.autoBroadcastJoinThreshold``) and
adaptive execution re-checks the real size at run time, so no hint is
forced on a table whose size is not known in advance.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.formatting import grouped_number, promotion_value_label
from .sales import distinct_sales, rfm

NEW_CUSTOMER = "New Customer"

# Default segment per cluster rank when no existing segment can be reused:
# (name, colour) for ranks 0..4; rank i >= 5 is 'Segmen {i+1}' in grey.
DEFAULT_SEGMENTS = [
    ("VIP", "#28a745"),
    ("Frequent Buyer", "#007bff"),
    ("Occasional Shopper", "#ffc107"),
    ("At Risk", "#6c757d"),
    ("New Customer", "#17a2b8"),
]
EXTRA_SEGMENT_COLOR = "#6c757d"
UNSET_COLOR = "#007bff"  # the colour a segment has until someone picks one

# Tier names of the batch segmentation script per rank 0..3; rank i >= 4 is
# 'Segment {i}' in grey.
TIER_SEGMENTS = [
    ("VIP / Platinum", "#28a745"),
    ("Gold / Loyal", "#007bff"),
    ("Silver / Occasional", "#ffc107"),
    ("Bronze / At Risk", "#dc3545"),
]
EXTRA_TIER_COLOR = "#6c757d"

# Default promotion per default segment name: (segment name, type, value).
DEFAULT_PROMOTIONS = [
    ("VIP", "percentage_discount", "10"),
    ("Frequent Buyer", "percentage_discount", "5"),
    ("Occasional Shopper", "fixed_discount", "2000"),
    ("New Customer", "fixed_discount", "5000"),
]

# Segment descriptions from buying members' means M (spend), F (frequency)
# and R (recency), one wording per screen that writes them.
DESCRIPTION_STYLES = [
    ("dashboard", "Rata-rata belanja Rp {M}, frekuensi {F}x, terakhir transaksi {R} hari lalu."),
    ("script", "Rata-rata: Rp {M}, {F}x Transaksi, Recency {R} hari."),
    ("seeder", "Rata-rata belanja Rp {M} dengan frekuensi {F}x."),
]

def zero_money() -> Column:
    """Rupiah zero with the type of a summed money column."""
    return F.lit(0).cast("decimal(22,2)")


def known_memberships(memberships: DataFrame, customers: DataFrame,
                      segments: DataFrame) -> DataFrame:
    """Memberships whose customer and segment both exist, with segment name and colour."""
    return (memberships.select("customer_id", "segment_id")
            .join(customers.select("customer_id"), "customer_id", "left_semi")
            .join(segments.select("segment_id", "segment_name", "color"), "segment_id"))


def member_rfm(memberships: DataFrame, segments: DataFrame, customers: DataFrame,
               tx: DataFrame, as_of) -> DataFrame:
    """RFM for every known membership; members who never bought get -1, 0, 0."""
    features = rfm(tx, as_of).select("customer_id", "recency", "frequency", "monetary")
    return (known_memberships(memberships, customers, segments)
            .join(features, "customer_id", "left")
            .select("customer_id", "segment_id", "segment_name", "color",
                    F.coalesce("recency", F.lit(-1)).cast("bigint").alias("recency"),
                    F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
                    F.coalesce("monetary", zero_money()).alias("monetary")))


_MEMBER_RFM_CTE = """
WITH sales AS (SELECT DISTINCT * FROM pos_transactions
               WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
r AS (SELECT customer_id,
             CAST(floor(date_diff('microsecond', max(created_at), TIMESTAMP '2025-12-01 00:00:00')
                        / 86400000000.0) AS BIGINT) AS recency,
             count(*) AS frequency, sum(total_amount) AS monetary
      FROM sales GROUP BY customer_id),
mr AS (
  SELECT m.customer_id, m.segment_id, g.segment_name, g.color,
         coalesce(r.recency, -1) AS recency, coalesce(r.frequency, 0) AS frequency,
         coalesce(r.monetary, 0) AS monetary
  FROM segment_memberships m
  JOIN customer_segments g ON g.segment_id = m.segment_id
  JOIN customers c ON c.customer_id = m.customer_id
  LEFT JOIN r ON r.customer_id = m.customer_id)
"""

MEMBER_RFM_SQL = _MEMBER_RFM_CTE + "SELECT * FROM mr"


def segment_profile(member_features: DataFrame) -> DataFrame:
    """Per segment: members and mean, min, max, sample deviation of R, F and M.

    Recency statistics cover members with a sale; if there are none
    mean, min and max are -1. A deviation over fewer than two values
    is 0.
    """
    rec = F.when(F.col("frequency") > 0, F.col("recency"))
    mon = F.col("monetary")
    agg = member_features.groupBy("segment_id", "segment_name", "color").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg(rec).alias("recency_mean"), F.min(rec).alias("recency_min"),
        F.max(rec).alias("recency_max"), F.stddev_samp(rec).alias("recency_std"),
        F.avg("frequency").alias("frequency_mean"), F.min("frequency").alias("frequency_min"),
        F.max("frequency").alias("frequency_max"), F.stddev_samp("frequency").alias("frequency_std"),
        F.avg(mon).alias("monetary_mean"), F.min(mon).alias("monetary_min"),
        F.max(mon).alias("monetary_max"), F.stddev_samp(mon.cast("double")).alias("monetary_std"))
    # Statistics are rounded (9 decimals, 6 for rupiah amounts) so that the
    # order in which tasks combine partial sums cannot change the result.
    return agg.select(
        "segment_id", "segment_name", "color", "members",
        F.round(F.coalesce(F.col("recency_mean"), F.lit(-1.0)), 9).alias("recency_mean"),
        F.coalesce(F.col("recency_min"), F.lit(-1)).cast("bigint").alias("recency_min"),
        F.coalesce(F.col("recency_max"), F.lit(-1)).cast("bigint").alias("recency_max"),
        F.round(F.coalesce(F.col("recency_std"), F.lit(0.0)), 9).alias("recency_std"),
        F.round("frequency_mean", 9).alias("frequency_mean"), "frequency_min", "frequency_max",
        F.round(F.coalesce(F.col("frequency_std"), F.lit(0.0)), 9).alias("frequency_std"),
        F.round(F.col("monetary_mean").cast("double"), 6).alias("monetary_mean"),
        "monetary_min", "monetary_max",
        F.round(F.coalesce(F.col("monetary_std"), F.lit(0.0)), 6).alias("monetary_std"))


SEGMENT_PROFILE_SQL = _MEMBER_RFM_CTE + """
SELECT segment_id, segment_name, color, count(*) AS members,
       round(coalesce(avg(CASE WHEN frequency > 0 THEN recency END), -1), 9) AS recency_mean,
       coalesce(min(CASE WHEN frequency > 0 THEN recency END), -1) AS recency_min,
       coalesce(max(CASE WHEN frequency > 0 THEN recency END), -1) AS recency_max,
       round(coalesce(stddev_samp(CASE WHEN frequency > 0 THEN recency END), 0), 9) AS recency_std,
       round(avg(frequency), 9) AS frequency_mean, min(frequency) AS frequency_min,
       max(frequency) AS frequency_max, round(coalesce(stddev_samp(frequency), 0), 9) AS frequency_std,
       round(CAST(avg(monetary) AS DOUBLE), 6) AS monetary_mean, min(monetary) AS monetary_min,
       max(monetary) AS monetary_max,
       round(coalesce(stddev_samp(CAST(monetary AS DOUBLE)), 0), 6) AS monetary_std
FROM mr GROUP BY segment_id, segment_name, color
"""


def segment_sizes(segments: DataFrame, memberships: DataFrame) -> DataFrame:
    """Membership rows per segment, empty segments included as 0."""
    counts = memberships.groupBy("segment_id").agg(F.count(F.lit(1)).alias("members"))
    return (segments.select("segment_id", "segment_name")
            .join(counts, "segment_id", "left")
            .select("segment_id", "segment_name",
                    F.coalesce("members", F.lit(0)).cast("bigint").alias("members")))


SEGMENT_SIZES_SQL = """
SELECT g.segment_id, g.segment_name, count(m.segment_id) AS members
FROM customer_segments g LEFT JOIN segment_memberships m ON m.segment_id = g.segment_id
GROUP BY g.segment_id, g.segment_name
"""


def segment_share(sizes: DataFrame) -> DataFrame:
    """Each segment's share of all memberships as a whole percentage, half up.

    The total is a window over the segment rows (one row per segment).
    """
    total = F.sum("members").over(Window.partitionBy())
    share = F.round(F.try_divide(F.col("members").cast("decimal(20,0)") * 100, total.cast("decimal(20,0)")), 0)
    return sizes.withColumn("share_pct", F.coalesce(share, F.lit(0)).cast("bigint"))


SEGMENT_SHARE_SQL = """
WITH s AS (
  SELECT g.segment_id, g.segment_name, count(m.segment_id) AS members
  FROM customer_segments g LEFT JOIN segment_memberships m ON m.segment_id = g.segment_id
  GROUP BY g.segment_id, g.segment_name)
SELECT segment_id, segment_name, members,
       CAST(coalesce(round(CAST(members AS DECIMAL(20,0)) * 100 / nullif(sum(members) OVER (), 0)), 0) AS BIGINT)
         AS share_pct
FROM s
"""


def segment_discount_total(tx: DataFrame, memberships: DataFrame, segments: DataFrame) -> DataFrame:
    """Discount ever given to each segment's current members; 0 if none.

    Discounts are summed per customer first, so the join to memberships
    moves one row per customer rather than one per sale.
    """
    per_customer = (distinct_sales(tx.where(F.col("customer_id").isNotNull())
                                   .select("transaction_id", "customer_id", "discount_amount"))
                    .groupBy("customer_id").agg(F.sum("discount_amount").alias("_discount")))
    per_segment = (memberships.select("customer_id", "segment_id")
                   .join(per_customer, "customer_id")
                   .groupBy("segment_id").agg(F.sum("_discount").alias("_discount")))
    return (segments.select("segment_id", "segment_name")
            .join(per_segment, "segment_id", "left")
            .select("segment_id", "segment_name",
                    F.coalesce(F.col("_discount"), zero_money()).cast("decimal(22,2)").alias("discount_total")))


SEGMENT_DISCOUNT_TOTAL_SQL = """
WITH s AS (SELECT DISTINCT * FROM pos_transactions)
SELECT g.segment_id, g.segment_name,
       coalesce((SELECT sum(s.discount_amount) FROM s JOIN segment_memberships m
                 ON m.customer_id = s.customer_id WHERE m.segment_id = g.segment_id), 0) AS discount_total
FROM customer_segments g
"""


def rfm_points(tx: DataFrame, customers: DataFrame, memberships: DataFrame,
               segments: DataFrame, as_of) -> DataFrame:
    """Scatter points: RFM per segmented buyer with ``radius = max(5, 25 - recency/10)``."""
    features = rfm(tx, as_of).select("customer_id", "recency", "frequency", "monetary")
    return (features.join(customers.select("customer_id", "name"), "customer_id")
            .join(memberships.select("customer_id", "segment_id"), "customer_id")
            .join(segments.select("segment_id", "segment_name"), "segment_id")
            .select("customer_id", "name", "segment_id", "segment_name", "recency", "frequency",
                    "monetary",
                    F.greatest(F.lit(5.0), F.lit(25.0) - F.col("recency") / 10.0).alias("radius")))


RFM_POINTS_SQL = """
WITH sales AS (SELECT DISTINCT * FROM pos_transactions
               WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
r AS (SELECT customer_id,
             CAST(floor(date_diff('microsecond', max(created_at), TIMESTAMP '2025-12-01 00:00:00')
                        / 86400000000.0) AS BIGINT) AS recency,
             count(*) AS frequency, sum(total_amount) AS monetary
      FROM sales GROUP BY customer_id)
SELECT r.customer_id, c.name, m.segment_id, g.segment_name, r.recency, r.frequency, r.monetary,
       greatest(5.0, 25.0 - r.recency / 10.0) AS radius
FROM r JOIN customers c ON c.customer_id = r.customer_id
JOIN segment_memberships m ON m.customer_id = r.customer_id
JOIN customer_segments g ON g.segment_id = m.segment_id
"""


def never_purchased(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Customers without any timed sale."""
    buyers = tx.where(F.col("created_at").isNotNull() & F.col("customer_id").isNotNull()) \
        .select("customer_id").distinct()
    return customers.select("customer_id", "name").join(buyers, "customer_id", "left_anti")


NEVER_PURCHASED_SQL = """
SELECT customer_id, name FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM pos_transactions t
                  WHERE t.customer_id = c.customer_id AND t.created_at IS NOT NULL)
"""


def _segment_names_per_customer(memberships: DataFrame, segments: DataFrame) -> DataFrame:
    return (memberships.select("customer_id", "segment_id")
            .join(segments.select("segment_id", "segment_name"), "segment_id")
            .groupBy("customer_id")
            .agg(F.sort_array(F.collect_list("segment_name")).alias("segments")))


def customer_directory(customers: DataFrame, memberships: DataFrame, segments: DataFrame) -> DataFrame:
    """Every customer with the sorted names of its existing segments."""
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return (customers.select("customer_id", "name", "phone", "email")
            .join(_segment_names_per_customer(memberships, segments), "customer_id", "left")
            .withColumn("segments", F.coalesce("segments", empty)))


CUSTOMER_DIRECTORY_SQL = """
SELECT c.customer_id, c.name, c.phone, c.email,
       coalesce((SELECT list(g.segment_name ORDER BY g.segment_name)
                 FROM segment_memberships m JOIN customer_segments g ON g.segment_id = m.segment_id
                 WHERE m.customer_id = c.customer_id), []) AS segments
FROM customers c
"""


def segment_members(customers: DataFrame, memberships: DataFrame, segment_id: int) -> DataFrame:
    """Customers with a membership of ``segment_id``."""
    members = memberships.where(F.col("segment_id") == segment_id).select("customer_id")
    return customers.select("customer_id", "name", "phone", "email").join(members, "customer_id", "left_semi")


SEGMENT_MEMBERS_SQL = """
SELECT customer_id, name, phone, email FROM customers c
WHERE EXISTS (SELECT 1 FROM segment_memberships m WHERE m.customer_id = c.customer_id AND m.segment_id = 3)
"""


def customer_offers(customers: DataFrame, memberships: DataFrame, segments: DataFrame,
                    promotions: DataFrame) -> DataFrame:
    """One row per known membership and promotion of its segment (NULLs if none)."""
    return (known_memberships(memberships, customers, segments)
            .join(promotions.select("segment_id", "promotion_id", "promotion_type", "promotion_value"),
                  "segment_id", "left")
            .select("customer_id", "segment_id", "segment_name", "promotion_id",
                    "promotion_type", "promotion_value"))


CUSTOMER_OFFERS_SQL = """
SELECT m.customer_id, m.segment_id, g.segment_name, p.promotion_id, p.promotion_type, p.promotion_value
FROM segment_memberships m
JOIN customers c ON c.customer_id = m.customer_id
JOIN customer_segments g ON g.segment_id = m.segment_id
LEFT JOIN promotions p ON p.segment_id = m.segment_id
"""


def promotion_catalog(promotions: DataFrame, segments: DataFrame) -> DataFrame:
    """Promotions with segment name, colour and a display label for the value."""
    return (promotions.join(segments.select("segment_id", "segment_name", "color"), "segment_id", "left")
            .select("promotion_id", "segment_id", "segment_name", "color", "promotion_type",
                    "promotion_value",
                    promotion_value_label(F.col("promotion_type"), F.col("promotion_value"))
                    .alias("value_label")))


def segment_discount_history(tx: DataFrame, customers: DataFrame, memberships: DataFrame,
                             segments: DataFrame, n: int = 20) -> DataFrame:
    """Per existing segment, the ``n`` newest discounted sales of its known members.

    ``row_number() <= n`` lets Spark keep only the top ``n`` per segment in
    each task before the shuffle (window group limit), so a large segment
    never reaches one task whole.
    """
    members = (memberships.select("customer_id", "segment_id")
               .join(segments.select("segment_id"), "segment_id", "left_semi")
               .join(customers.select("customer_id", F.col("name").alias("customer_name")), "customer_id"))
    discounted = distinct_sales(
        tx.where((F.col("discount_amount") > 0) & F.col("created_at").isNotNull()
                 & F.col("customer_id").isNotNull())
        .select("transaction_id", "customer_id", "created_at", "discount_amount"))
    newest = Window.partitionBy("segment_id").orderBy(F.col("created_at").desc(),
                                                      F.col("transaction_id").desc())
    return (discounted.join(members, "customer_id")
            .withColumn("position", F.row_number().over(newest))
            .where(F.col("position") <= n)
            .select("segment_id", "position", "transaction_id", "customer_id", "customer_name",
                    "created_at", "discount_amount"))


SEGMENT_DISCOUNT_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM pos_transactions
           WHERE discount_amount > 0 AND created_at IS NOT NULL AND customer_id IS NOT NULL),
j AS (
  SELECT m.segment_id, s.transaction_id, s.customer_id, c.name AS customer_name, s.created_at,
         s.discount_amount,
         row_number() OVER (PARTITION BY m.segment_id ORDER BY s.created_at DESC, s.transaction_id DESC) AS position
  FROM s JOIN segment_memberships m ON m.customer_id = s.customer_id
  JOIN customer_segments g ON g.segment_id = m.segment_id
  JOIN customers c ON c.customer_id = s.customer_id)
SELECT segment_id, CAST(position AS INTEGER) AS position, transaction_id, customer_id, customer_name,
       created_at, discount_amount
FROM j WHERE position <= 20
"""


def segment_monthly_turnover(tx: DataFrame, memberships: DataFrame, segments: DataFrame) -> DataFrame:
    """Monthly sales, net and discount totals of each existing segment's members.

    Sales are first reduced to one row per (customer, month), then joined
    to memberships, so the join moves per-customer monthly totals.
    """
    monthly = (distinct_sales(tx.where(F.col("created_at").isNotNull() & F.col("customer_id").isNotNull())
                              .select("transaction_id", "customer_id", "created_at",
                                      "total_amount", "discount_amount"))
               .groupBy("customer_id", F.trunc("created_at", "month").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_net"),
                    F.sum("discount_amount").alias("_disc")))
    members = (memberships.select("customer_id", "segment_id")
               .join(segments.select("segment_id"), "segment_id", "left_semi"))
    return (monthly.join(members, "customer_id")
            .groupBy("segment_id", "month_start")
            .agg(F.sum("_n").cast("bigint").alias("transactions"),
                 F.sum("_net").cast("decimal(22,2)").alias("net_total"),
                 F.coalesce(F.sum("_disc"), zero_money()).cast("decimal(22,2)").alias("discount_total")))


SEGMENT_MONTHLY_TURNOVER_SQL = """
SELECT m.segment_id, CAST(date_trunc('month', s.created_at) AS DATE) AS month_start,
       count(*) AS transactions, sum(s.total_amount) AS net_total,
       coalesce(sum(s.discount_amount), 0) AS discount_total
FROM (SELECT DISTINCT * FROM pos_transactions WHERE created_at IS NOT NULL AND customer_id IS NOT NULL) s
JOIN segment_memberships m ON m.customer_id = s.customer_id
JOIN customer_segments g ON g.segment_id = m.segment_id
GROUP BY 1, 2
"""


def customer_profile(customers: DataFrame, tx: DataFrame, memberships: DataFrame,
                     segments: DataFrame, promotions: DataFrame, as_of) -> DataFrame:
    """One row per customer: RFM (-1, 0, 0 without sales), segment names, promotion ids."""
    features = rfm(tx, as_of).select("customer_id", "recency", "frequency", "monetary")
    existing = memberships.select("customer_id", "segment_id").join(
        segments.select("segment_id", "segment_name"), "segment_id")
    names = existing.groupBy("customer_id").agg(F.sort_array(F.collect_list("segment_name")).alias("segments"))
    promos = (existing.select("customer_id", "segment_id")
              .join(promotions.select("segment_id", "promotion_id"), "segment_id")
              .groupBy("customer_id").agg(F.sort_array(F.collect_set("promotion_id")).alias("promotion_ids")))
    return (customers.select("customer_id", "name")
            .join(features, "customer_id", "left")
            .join(names, "customer_id", "left")
            .join(promos, "customer_id", "left")
            .select("customer_id", "name",
                    F.coalesce("recency", F.lit(-1)).cast("bigint").alias("recency"),
                    F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
                    F.coalesce("monetary", zero_money()).alias("monetary"),
                    F.coalesce("segments", F.array().cast("array<string>")).alias("segments"),
                    F.coalesce("promotion_ids", F.array().cast("array<bigint>")).alias("promotion_ids")))


def default_promotions(segments: DataFrame) -> DataFrame:
    """The default promotion of every segment whose name matches a rule exactly."""
    rules = segments.sparkSession.createDataFrame(
        DEFAULT_PROMOTIONS, "segment_name string, promotion_type string, promotion_value string")
    return (segments.select("segment_id", "segment_name")
            .join(rules, "segment_name")
            .select("segment_id", "segment_name", "promotion_type",
                    F.col("promotion_value").cast("decimal(10,2)").alias("promotion_value")))


DEFAULT_PROMOTIONS_SQL = """
SELECT g.segment_id, g.segment_name, r.promotion_type, CAST(r.promotion_value AS DECIMAL(10,2)) AS promotion_value
FROM customer_segments g JOIN (VALUES
  ('VIP', 'percentage_discount', 10), ('Frequent Buyer', 'percentage_discount', 5),
  ('Occasional Shopper', 'fixed_discount', 2000), ('New Customer', 'fixed_discount', 5000))
  r(segment_name, promotion_type, promotion_value) ON r.segment_name = g.segment_name
"""


def rank_groups(member_features: DataFrame, group: str = "segment_id") -> DataFrame:
    """Rank groups of buyers by mean spend, highest first; ties by lower id.

    Input has one row per buyer with ``monetary``; the ranking window runs
    over one row per group.
    """
    means = (member_features.groupBy(group)
             .agg(F.count(F.lit(1)).alias("members"),
                  F.round(F.avg("monetary").cast("double"), 6).alias("monetary_mean")))
    order = Window.orderBy(F.col("monetary_mean").desc(), F.col(group))
    return means.withColumn("rank", (F.row_number().over(order) - 1).cast("int"))


RANK_CLUSTERS_SQL = _MEMBER_RFM_CTE + """
SELECT segment_id, count(*) AS members, round(CAST(avg(monetary) AS DOUBLE), 6) AS monetary_mean,
       CAST(row_number() OVER (ORDER BY avg(monetary) DESC, segment_id) - 1 AS INTEGER) AS rank
FROM mr WHERE frequency > 0 GROUP BY segment_id
"""


def describe(style: str) -> Column:
    """The description sentence of ``style`` from columns of mean spend, frequency, recency."""
    parts = {"M": grouped_number(F.col("monetary_mean"), 0),
             "F": grouped_number(F.col("frequency_mean"), 1, grouping=False),
             "R": grouped_number(F.col("recency_mean"), 0, grouping=False)}
    pieces = re.split(r"\{([MFR])\}", dict(DESCRIPTION_STYLES)[style])
    # re.split with one group alternates literal text and placeholder names.
    return F.concat(*[parts[p] if i % 2 else F.lit(p) for i, p in enumerate(pieces)])


def describe_segments(member_features: DataFrame, group: str = "segment_id") -> DataFrame:
    """Three description sentences per group of buying members.

    Means are exact decimals for spend and doubles for frequency and
    recency; formatting rounds half to even.
    """
    buyers = member_features.where(F.col("frequency") > 0)
    means = buyers.groupBy(group).agg(F.avg("monetary").alias("monetary_mean"),
                                      F.avg("frequency").alias("frequency_mean"),
                                      F.avg("recency").alias("recency_mean"))
    styles = F.array(*[F.struct(F.lit(name).alias("style"), describe(name).alias("description"))
                       for name, _ in DESCRIPTION_STYLES])
    return means.select(group, F.inline(styles))


def label_segments(segments: DataFrame, ks=(3, 4, 5)) -> DataFrame:
    """Map cluster ranks to segments for each k, reusing existing segments in id order.

    Rank i reuses the i-th segment (by id) not named 'New Customer', with
    its name and colour. Past those, the rank's default name is looked up
    by exact name ('found'; it takes the default colour only while its
    colour is still the unset blue) or else 'created' with a new id.
    """
    spark = segments.sparkSession
    top = max(ks)
    defaults = [(i, *(DEFAULT_SEGMENTS[i] if i < len(DEFAULT_SEGMENTS)
                      else (f"Segmen {i + 1}", EXTRA_SEGMENT_COLOR))) for i in range(top)]
    ranks = spark.createDataFrame(
        [(k, i, name, color) for k in ks for i, name, color in defaults if i < k],
        "k int, cluster_rank int, default_name string, default_color string")
    reusable = (segments.where(F.col("segment_name") != NEW_CUSTOMER)
                .withColumn("cluster_rank", (F.row_number().over(Window.orderBy("segment_id")) - 1).cast("int"))
                .select("cluster_rank", F.col("segment_id").alias("r_id"),
                        F.col("segment_name").alias("r_name"), F.col("color").alias("r_color")))
    by_name = (segments.groupBy("segment_name")
               .agg(F.min("segment_id").alias("f_id"), F.min_by("color", "segment_id").alias("f_color"))
               .withColumnRenamed("segment_name", "default_name"))
    next_id = segments.agg(F.coalesce(F.max("segment_id"), F.lit(0)).alias("_max"), F.lit(1).alias("_one"))
    joined = (ranks.withColumn("_one", F.lit(1))
              .join(reusable, "cluster_rank", "left")
              .join(by_name, "default_name", "left")
              .join(next_id, "_one"))
    created = F.col("r_id").isNull() & F.col("f_id").isNull()
    created_seq = F.sum(F.when(created, 1).otherwise(0)).over(
        Window.partitionBy("k").orderBy("cluster_rank").rowsBetween(Window.unboundedPreceding, 0))
    return (joined.withColumn("_seq", created_seq)
            .select(
                "k", "cluster_rank",
                F.when(F.col("r_id").isNotNull(), F.col("r_id"))
                .when(F.col("f_id").isNotNull(), F.col("f_id"))
                .otherwise(F.col("_max") + F.col("_seq")).alias("segment_id"),
                F.coalesce("r_name", "default_name").alias("segment_name"),
                F.when(F.col("r_id").isNotNull(), F.col("r_color"))
                .when(F.col("f_id").isNotNull(),
                      F.when(F.col("f_color") == UNSET_COLOR, F.col("default_color")).otherwise(F.col("f_color")))
                .otherwise(F.col("default_color")).alias("color"),
                F.when(F.col("r_id").isNotNull(), F.lit("reused"))
                .when(F.col("f_id").isNotNull(), F.lit("found"))
                .otherwise(F.lit("created")).alias("action")))


def label_tiers(segments: DataFrame, ks=(3, 4, 5)) -> DataFrame:
    """The batch script's tier per rank; ``existed`` when a segment has that exact name."""
    spark = segments.sparkSession
    tiers = [(i, *(TIER_SEGMENTS[i] if i < len(TIER_SEGMENTS) else (f"Segment {i}", EXTRA_TIER_COLOR)))
             for i in range(max(ks))]
    ranks = spark.createDataFrame(
        [(k, i, name, color) for k in ks for i, name, color in tiers if i < k],
        "k int, cluster_rank int, segment_name string, color string")
    names = segments.select("segment_name").distinct().withColumn("existed", F.lit(True))
    return (ranks.join(names, "segment_name", "left")
            .select("k", "cluster_rank", "segment_name", "color",
                    F.coalesce("existed", F.lit(False)).alias("existed")))


def list_segments(segments: DataFrame) -> DataFrame:
    """Segments by exact name, then id, numbered from 1 (one row per segment)."""
    order = Window.orderBy(F.col("segment_name").asc_nulls_last(), F.col("segment_id"))
    return segments.select("segment_id", "segment_name", "color",
                           F.row_number().over(order).cast("int").alias("position"))


LIST_SEGMENTS_SQL = """
SELECT segment_id, segment_name, color,
       CAST(row_number() OVER (ORDER BY segment_name, segment_id) AS INTEGER) AS position
FROM customer_segments
"""


_TILL_SEGMENTS = "array<struct<id:bigint,name:string,color:string>>"
_TILL_PROMOTIONS = "array<struct<type:string,value:decimal(10,2),description:string>>"


def till_offers(customers: DataFrame, memberships: DataFrame, segments: DataFrame,
                promotions: DataFrame) -> DataFrame:
    """One record per customer with the segments and promotions the till shows, as nested lists.

    Segments come by id, promotions by segment and promotion id; both lists
    are empty when there is nothing to show. Promotions are gathered per
    segment first, so each is gathered once and not once per member.
    """
    offers = promotions.groupBy("segment_id").agg(F.sort_array(F.collect_list(F.struct(
        "promotion_id", "promotion_type", "promotion_value", "description"))).alias("offers"))
    shown = segments.select("segment_id", "segment_name", "color").join(offers, "segment_id", "left")
    listed = (memberships.select("customer_id", "segment_id").distinct().join(shown, "segment_id")
              .groupBy("customer_id")
              .agg(F.sort_array(F.collect_list(F.struct("segment_id", "segment_name", "color", "offers")))
                   .alias("_listed")))
    own = F.transform("_listed", lambda s: F.struct(s.segment_id, s.segment_name, s.color)).cast(_TILL_SEGMENTS)
    promoted = F.flatten(F.filter(F.transform("_listed", lambda s: s.offers), lambda o: o.isNotNull()))
    promoted = F.transform(promoted, lambda o: F.struct(o.promotion_type, o.promotion_value, o.description)) \
        .cast(_TILL_PROMOTIONS)
    return (customers.select("customer_id", "name").join(listed, "customer_id", "left")
            .select("customer_id", "name",
                    F.coalesce(own, F.array().cast(_TILL_SEGMENTS)).alias("segments"),
                    F.coalesce(promoted, F.array().cast(_TILL_PROMOTIONS)).alias("promotions")))


TILL_OFFERS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, segment_id FROM segment_memberships),
s AS (SELECT m.customer_id, list({'id': g.segment_id, 'name': g.segment_name, 'color': g.color}
                                 ORDER BY g.segment_id) AS segments
      FROM m JOIN customer_segments g ON g.segment_id = m.segment_id GROUP BY m.customer_id),
p AS (SELECT m.customer_id, list({'type': p.promotion_type, 'value': p.promotion_value,
                                  'description': p.description} ORDER BY p.segment_id, p.promotion_id) AS promotions
      FROM m JOIN customer_segments g ON g.segment_id = m.segment_id
      JOIN promotions p ON p.segment_id = m.segment_id GROUP BY m.customer_id)
SELECT c.customer_id, c.name, coalesce(s.segments, []) AS segments, coalesce(p.promotions, []) AS promotions
FROM customers c LEFT JOIN s ON s.customer_id = c.customer_id LEFT JOIN p ON p.customer_id = c.customer_id
"""
