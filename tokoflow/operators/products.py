"""Product reports: monthly sales by product, reordering, and products that sell together.

Lines repeated by the till are exact copies and count once; a repeated sale
row does not repeat its lines.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..session import materialize
from .sales import distinct_sales, filter_period
from .windows import numbered

# Sale lines that one task removes repeats from and sums per sale.
LINES_PER_TASK = 250_000


def product_turnover(tx: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per month and product: sales, units, turnover at line prices, and the rank by turnover.

    Lines are summed per sale and then per month, so a product in most
    sales is combined in many tasks. Sales and lines are spread by sale over
    tasks whose number follows the number of lines, so a task's memory doesn't
    grow with the history. The ranking sorts one row per product.
    """
    parts = max(tx.sparkSession.sparkContext.defaultParallelism, math.ceil(items.count() / LINES_PER_TASK))
    items = items.repartition(parts, "transaction_id")
    tx = tx.where(F.col("created_at").isNotNull()).select("transaction_id", "created_at").repartition(parts, "transaction_id")
    sales = distinct_sales(tx) \
        .select("transaction_id", F.trunc("created_at", "month").alias("month_start"))
    per_sale = (items.distinct().join(sales, "transaction_id")
                .groupBy("month_start", "product_id", "transaction_id")
                .agg(F.sum("quantity").alias("units"), F.sum(F.col("price") * F.col("quantity")).alias("turnover")))
    monthly = per_sale.groupBy("month_start", "product_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("units").alias("units"),
        F.sum("turnover").cast("decimal(33,2)").alias("turnover"))
    best_first = Window.partitionBy("month_start").orderBy(F.col("turnover").desc(), F.col("product_id"))
    return (monthly.join(products.select("product_id", F.col("name").alias("product_name")), "product_id", "left")
            .select("month_start", "product_id", "product_name", "sales", "units", "turnover",
                    F.row_number().over(best_first).alias("rank")))


PRODUCT_TURNOVER_SQL = """
WITH s AS (SELECT DISTINCT transaction_id, created_at FROM pos_transactions WHERE created_at IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', s.created_at) AS DATE) AS month_start, l.product_id,
             count(DISTINCT l.transaction_id) AS sales, CAST(sum(l.quantity) AS BIGINT) AS units,
             sum(l.price * l.quantity) AS turnover
      FROM (SELECT DISTINCT * FROM transaction_items) l JOIN s ON s.transaction_id = l.transaction_id
      GROUP BY 1, 2)
SELECT m.month_start, m.product_id, p.name AS product_name, m.sales, m.units, m.turnover,
       row_number() OVER (PARTITION BY m.month_start ORDER BY m.turnover DESC, m.product_id) AS rank
FROM m LEFT JOIN products p ON p.product_id = m.product_id
"""


def restock_plan(products: DataFrame, tx: DataFrame, items: DataFrame, today, days: int = 30) -> DataFrame:
    """Every product by the days its stock lasts at the rate of the ``days`` days up to ``today``.

    Without stock nothing is left; stock that did not sell has no end (NULL).
    """
    last = as_date(today)
    recent = filter_period(tx, last - dt.timedelta(days=days - 1), last).select("transaction_id").distinct()
    sold = (items.distinct().join(recent, "transaction_id", "left_semi")
            .groupBy("product_id").agg(F.sum("quantity").alias("sold")))
    stock = F.col("stock").cast("bigint")
    days_left = F.when(stock <= 0, F.lit(0.0)).when(F.col("sold") > 0, stock * F.lit(days) / F.col("sold"))
    rows = (products.select("product_id", "sku", "name", "stock").join(sold, "product_id", "left")
            .withColumn("sold", F.coalesce("sold", F.lit(0).cast("bigint")))
            .withColumn("days_left", days_left))
    return numbered(rows, [F.col("days_left").asc_nulls_last(), F.col("sold").desc(), F.col("product_id")])


RESTOCK_PLAN_SQL = """
WITH s AS (SELECT DISTINCT transaction_id FROM pos_transactions
           WHERE created_at >= TIMESTAMP '2025-11-01' AND created_at < TIMESTAMP '2025-12-01'),
q AS (SELECT product_id, sum(quantity) AS sold FROM (SELECT DISTINCT * FROM transaction_items)
      WHERE transaction_id IN (SELECT transaction_id FROM s) GROUP BY product_id),
r AS (SELECT p.product_id, p.sku, p.name, p.stock, CAST(coalesce(q.sold, 0) AS BIGINT) AS sold,
             CASE WHEN p.stock <= 0 THEN 0.0::DOUBLE
                  WHEN q.sold > 0 THEN p.stock * 30 / q.sold::DOUBLE END AS days_left
      FROM products p LEFT JOIN q ON q.product_id = p.product_id)
SELECT product_id, sku, name, stock, sold, days_left,
       row_number() OVER (ORDER BY days_left NULLS LAST, sold DESC, product_id) AS position
FROM r
"""


def bought_together(tx: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of products found in one basket, with their counts and lift.

    A sale's products are gathered once; pairs are made inside each basket
    and counted before they are shuffled.
    """
    known = tx.select("transaction_id").distinct()
    baskets = materialize(items.select("transaction_id", "product_id").join(known, "transaction_id", "left_semi")
                          .groupBy("transaction_id").agg(F.collect_set("product_id").alias("products")), "baskets")
    total = baskets.count()
    single = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").count()
    pairs = (baskets.select("products", F.explode("products").alias("product_a"))
             .select("product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_both")))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("product_id").alias(f"product_{side}"),
                                         F.col("count").alias(f"baskets_{side}")), f"product_{side}")
    lift = F.col("baskets_both").cast("double") * F.lit(total) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets_a", "baskets_b", "baskets_both", lift.alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT transaction_id, product_id FROM transaction_items
           WHERE transaction_id IN (SELECT transaction_id FROM pos_transactions)),
n AS (SELECT product_id, count(*) AS baskets FROM b WHERE product_id IS NOT NULL GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets_both
      FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.product_a, p.product_b, na.baskets AS baskets_a, nb.baskets AS baskets_b, p.baskets_both,
       p.baskets_both::DOUBLE * (SELECT count(DISTINCT transaction_id) FROM b)
         / (na.baskets::DOUBLE * nb.baskets) AS lift
FROM p JOIN n na ON na.product_id = p.product_a JOIN n nb ON nb.product_id = p.product_b
"""


def product_pages(products: DataFrame, per_page: int = 20) -> DataFrame:
    """The whole product list by name, dealt into pages, with running numbers and the total."""
    rows = products.select("product_id", "sku", "name", "category", "price", "unit", "stock")
    listed = numbered(rows, [F.col("name").asc_nulls_last(), F.col("product_id")], "row_number")
    return listed.select(*rows.columns, F.col("row_number").cast("bigint").alias("row_number"),
                         (F.floor((F.col("row_number") - 1) / per_page) + 1).cast("int").alias("page"),
                         F.lit(products.count()).cast("bigint").alias("total"))


PRODUCT_PAGES_SQL = """
SELECT product_id, sku, name, category, price, unit, stock, rn AS row_number, (rn - 1) // 20 + 1 AS page,
       (SELECT count(*) FROM products) AS total
FROM (SELECT *, row_number() OVER (ORDER BY name, product_id) AS rn FROM products)
"""


def segment_products(tx: DataFrame, items: DataFrame, memberships: DataFrame, segments: DataFrame) -> DataFrame:
    """What each segment's members buy, and how much more often than customers at large (``lift``).

    Lines are summed per customer and product once; members and all customers
    are counted from those sums. Units and turnover cover members' purchases.
    """
    sales = tx.where(F.col("customer_id").isNotNull()).select("transaction_id", "customer_id").distinct()
    bought = materialize(items.distinct().join(sales, "transaction_id").groupBy("customer_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("price") * F.col("quantity")).alias("turnover")), "bought")
    buyers = bought.select("customer_id").distinct()
    members = memberships.select("customer_id", "segment_id").distinct() \
        .join(segments.select("segment_id"), "segment_id", "left_semi")
    per_segment = members.join(buyers, "customer_id").groupBy("segment_id").agg(F.count(F.lit(1)).alias("segment_buyers"))
    everyone = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("all_buyers"))
    share = F.col("buyers") / F.col("segment_buyers")
    return (bought.join(members, "customer_id").groupBy("segment_id", "product_id")
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("units").alias("units"),
                 F.sum("turnover").cast("decimal(33,2)").alias("turnover"))
            .join(per_segment, "segment_id").join(everyone, "product_id")
            .select("segment_id", "product_id", "buyers", "segment_buyers", "units", "turnover",
                    (share / (F.col("all_buyers") / F.lit(buyers.count()))).alias("lift")))


SEGMENT_PRODUCTS_SQL = """
WITH s AS (SELECT DISTINCT transaction_id, customer_id FROM pos_transactions WHERE customer_id IS NOT NULL),
b AS (SELECT s.customer_id, i.product_id, i.quantity, i.price
      FROM (SELECT DISTINCT * FROM transaction_items) i JOIN s ON s.transaction_id = i.transaction_id),
m AS (SELECT DISTINCT customer_id, segment_id FROM segment_memberships
      WHERE segment_id IN (SELECT segment_id FROM customer_segments)),
n AS (SELECT m.segment_id, count(DISTINCT b.customer_id) AS segment_buyers
      FROM b JOIN m ON m.customer_id = b.customer_id GROUP BY 1),
a AS (SELECT product_id, count(DISTINCT customer_id) AS all_buyers FROM b GROUP BY 1)
SELECT m.segment_id, b.product_id, count(DISTINCT b.customer_id) AS buyers, n.segment_buyers,
       CAST(sum(b.quantity) AS BIGINT) AS units, sum(b.price * b.quantity) AS turnover,
       (count(DISTINCT b.customer_id)::DOUBLE / n.segment_buyers)
         / (a.all_buyers::DOUBLE / (SELECT count(DISTINCT customer_id) FROM b)) AS lift
FROM b JOIN m ON m.customer_id = b.customer_id JOIN n ON n.segment_id = m.segment_id JOIN a ON a.product_id = b.product_id
GROUP BY m.segment_id, b.product_id, n.segment_buyers, a.all_buyers
"""
