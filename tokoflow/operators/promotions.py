"""What today's promotions would have cost on past sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sales import distinct_sales


def best_offers(memberships: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per customer, the highest percentage and the highest fixed discount of all their segments.

    Whatever a sale amounts to, no other promotion of the customer can win it,
    so sales need not be paired with promotions. Of equal values the lower
    ``promotion_id`` comes first.
    """
    def best(kind: str):
        order = F.struct("promotion_value", -F.col("promotion_id"))
        return F.max_by(F.struct("promotion_id", "promotion_value"),
                        F.when(F.col("promotion_type") == kind, order))

    return (memberships.select("customer_id", "segment_id").distinct().join(promotions, "segment_id")
            .groupBy("customer_id")
            .agg(best("percentage_discount").alias("percentage"), best("fixed_discount").alias("fixed")))


def promotion_backtest(tx: DataFrame, customers: DataFrame, memberships: DataFrame, promotions: DataFrame) -> DataFrame:
    """Replay all sales with an amount against today's promotions and memberships.

    Per promotion: the sales it could apply to, those it wins as the customer's
    most valuable one, its discounts on them and the discounts really given.
    """
    sales = distinct_sales(tx, "transaction_id", "customer_id", "total_amount", "discount_amount") \
        .withColumn("given", F.coalesce("discount_amount", F.lit(0).cast("decimal(12,2)"))) \
        .withColumn("gross", F.col("total_amount") + F.col("given")).where("gross > 0") \
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    # Every sale of a member is open to all promotions of the segment, so totals per customer are enough.
    per_segment = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales")) \
        .join(memberships.select("customer_id", "segment_id").distinct(), "customer_id") \
        .groupBy("segment_id").agg(F.sum("sales").alias("eligible_sales"))

    percent = F.col("gross") * F.col("percentage.promotion_value") * F.lit("0.01").cast("decimal(3,2)")
    offers = [F.struct(value.cast("decimal(38,6)").alias("amount"), (-F.col(f"{kind}.promotion_id")).alias("order"))
              for kind, value in (("percentage", percent), ("fixed", F.col("fixed.promotion_value")))]
    usable = F.filter(F.array(*offers), lambda offer: offer["amount"] > 0)
    won = sales.join(best_offers(memberships, promotions), "customer_id") \
        .withColumn("best", F.array_max(usable)).where("best is not null") \
        .groupBy((-F.col("best.order")).alias("promotion_id")).agg(
            F.count(F.lit(1)).alias("won_sales"),
            F.sum(F.round(F.least(F.col("best.amount"), F.col("gross").cast("decimal(38,6)")), 2)).alias("discount_total"),
            F.sum("given").alias("given_total"))
    return promotions.select("promotion_id", "segment_id").join(per_segment, "segment_id", "left") \
        .join(won, "promotion_id", "left") \
        .select("promotion_id", "segment_id", *[F.coalesce(name, F.lit(0)).cast(kind).alias(name) for name, kind in (
            ("eligible_sales", "bigint"), ("won_sales", "bigint"), ("discount_total", "decimal(23,2)"),
            ("given_total", "decimal(22,2)"))])


PROMOTION_BACKTEST_SQL = """
WITH s AS (
  SELECT DISTINCT transaction_id, customer_id, coalesce(discount_amount, 0) AS given,
         total_amount + coalesce(discount_amount, 0) AS gross
  FROM pos_transactions WHERE customer_id IN (SELECT customer_id FROM customers)),
c AS (
  SELECT s.*, p.promotion_id,
         CASE p.promotion_type WHEN 'percentage_discount' THEN CAST(gross * p.promotion_value AS DECIMAL(30,4)) * 0.01
              WHEN 'fixed_discount' THEN p.promotion_value ELSE 0 END AS amount
  FROM s JOIN (SELECT DISTINCT customer_id, segment_id FROM segment_memberships) m ON m.customer_id = s.customer_id
  JOIN promotions p ON p.segment_id = m.segment_id WHERE gross > 0),
r AS (SELECT *, amount > 0 AND row_number() OVER (PARTITION BY transaction_id ORDER BY amount DESC, promotion_id) = 1 AS won
      FROM c)
SELECT p.promotion_id, p.segment_id, count(r.transaction_id) AS eligible_sales, count(*) FILTER (r.won) AS won_sales,
       coalesce(sum(round(least(r.amount, r.gross), 2)) FILTER (r.won), 0) AS discount_total,
       coalesce(sum(r.given) FILTER (r.won), 0) AS given_total
FROM promotions p LEFT JOIN r ON r.promotion_id = p.promotion_id GROUP BY p.promotion_id, p.segment_id
"""
