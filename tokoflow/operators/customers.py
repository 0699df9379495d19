"""Customers over time: retention, distinct customers of any period, and merging double records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .sales import distinct_sales

# Customers that a day's sketch keeps exactly, as a power of two. Beyond them
# the relative standard error is 1 / sqrt(2 ** SKETCH_SIZE), 0.8%.
SKETCH_SIZE = 14

PERIODS = ("month", "quarter", "year")


def customer_retention(tx: DataFrame) -> DataFrame:
    """How many of the customers who first bought in a month buy again in each later month.

    Sales are summed per customer and month before anything else, so a busy
    customer is a few rows from there on. Every month up to the latest sale
    has a row, also when nobody of the group bought in it.
    """
    timed = tx.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    monthly = (distinct_sales(timed, "transaction_id", "customer_id", "total_amount", "created_at")
               .groupBy("customer_id", F.trunc("created_at", "month").alias("month"))
               .agg(F.sum("total_amount").alias("net_total")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    groups = materialize(monthly.withColumn("first_month", first).groupBy("first_month", "month")
                         .agg(F.count(F.lit(1)).alias("active"), F.sum("net_total").alias("net_total")), "retention")
    # From here on there is one row per pair of months.
    months_later = F.months_between("month", "first_month").cast("int")
    sizes = groups.where("month = first_month").select("first_month", F.col("active").alias("customers"))
    last = groups.agg(F.max("month").alias("last"))
    grid = sizes.join(last, F.col("first_month") <= F.col("last")).select(
        "first_month", "customers",
        F.explode(F.sequence(F.lit(0), F.months_between("last", "first_month").cast("int"))).alias("months_later"))
    seen = groups.select("first_month", months_later.alias("months_later"), "active", "net_total")
    active = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(seen, ["first_month", "months_later"], "left").select(
        "first_month", "months_later", "customers", active.alias("active"),
        (active / F.col("customers")).alias("retention"),
        F.coalesce("net_total", F.lit(0)).cast("decimal(22,2)").alias("net_total"))


CUSTOMER_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT transaction_id, customer_id, total_amount, CAST(date_trunc('month', created_at) AS DATE) AS m
           FROM pos_transactions WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT customer_id, min(m) AS first_month FROM s GROUP BY customer_id),
z AS (SELECT first_month, count(*) AS customers FROM f GROUP BY first_month),
g AS (SELECT first_month, customers, unnest(range(date_diff('month', first_month, (SELECT max(m) FROM s)) + 1)) AS k FROM z)
SELECT g.first_month, CAST(g.k AS INTEGER) AS months_later, g.customers, count(DISTINCT s.customer_id) AS active,
       count(DISTINCT s.customer_id)::DOUBLE / g.customers AS retention, coalesce(sum(s.total_amount), 0) AS net_total
FROM g LEFT JOIN f ON f.first_month = g.first_month
LEFT JOIN s ON s.customer_id = f.customer_id AND s.m = g.first_month + to_months(CAST(g.k AS INTEGER))
GROUP BY g.first_month, g.k, g.customers
"""


def daily_customers(tx: DataFrame) -> DataFrame:
    """One summary per day with sales: their number, and a sketch of the customers that can be combined over days."""
    sales = distinct_sales(tx.where(F.col("created_at").isNotNull()), "transaction_id", "customer_id", "created_at")
    return (sales.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("customers")))


def period_customers(daily: DataFrame) -> DataFrame:
    """Sales and distinct customers of every month, quarter and year, from :func:`daily_customers` alone.

    A customer who buys on several days counts once. Counts up to
    ``2 ** SKETCH_SIZE`` are exact, larger ones estimates.
    """
    periods = F.array(*[F.struct(F.lit(name).alias("period"), F.trunc("day", name).alias("first_day"))
                        for name in PERIODS])
    return (daily.select("transactions", "customers", F.inline(periods)).groupBy("period", "first_day")
            .agg(F.sum("transactions").alias("transactions"),
                 F.theta_sketch_estimate(F.theta_union_agg("customers", SKETCH_SIZE)).alias("customers_approx")))


def phone_key(phone: Column) -> Column:
    """A phone number however written: its digits, the country's 62 read as 0; NULL unless 9 to 15 digits."""
    digits = F.regexp_replace(F.regexp_replace(phone, "[^0-9]", ""), "^62", "0")
    return F.when(F.char_length(digits).between(9, 15), digits)


def email_key(email: Column) -> Column:
    """An address in lower case without white space around it; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(email, r"(?U)\A\s+|\s+\z", "")), F.lit(""))


def same_customers(customers: DataFrame) -> DataFrame:
    """Each customer (``customer_id``) with the record to keep (``kept_id``): the lowest id it is linked to.

    Customers are linked by a shared phone or e-mail, also through others.
    All holders of a value are linked to its lowest holder, so a value that
    very many share gives one link each and no pairs.
    """
    keys = F.array(F.struct(F.lit("phone").alias("kind"), phone_key(F.col("phone")).alias("value")),
                   F.struct(F.lit("email").alias("kind"), email_key(F.col("email")).alias("value")))
    held = customers.select("customer_id", F.inline(keys)).where("value is not null")
    lowest = held.groupBy("kind", "value").agg(F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")) \
        .where("lowest < highest").drop("highest")
    links = held.join(lowest, ["kind", "value"]).select("customer_id", "lowest")
    labels = materialize(connected_components(links, "customer_id", "lowest"), "same_customers")
    kept = labels.groupBy("label").agg(F.min("node").alias("kept_id"))
    members = labels.join(kept, "label").select(F.col("node").alias("customer_id"), "kept_id")
    return customers.select("customer_id").join(members, "customer_id", "left") \
        .withColumn("kept_id", F.coalesce("kept_id", "customer_id"))


def merge_customers(customers: DataFrame, tx: DataFrame, memberships: DataFrame) -> dict[str, DataFrame]:
    """Merge customers registered more than once: outcomes, and the three tables after it.

    The kept record stays as it is and takes over sales and segments; of two
    memberships of one segment the earlier assignment counts.
    """
    same = materialize(same_customers(customers), "merged_customers")
    merged = same.where("customer_id != kept_id")
    moved = tx.join(merged, "customer_id").select("customer_id", "transaction_id").distinct() \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales_moved"))

    def under_kept(table: DataFrame) -> DataFrame:
        return table.join(merged, "customer_id", "left") \
            .withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(table.columns)

    return {"outcomes": same.join(moved, "customer_id", "left")
                            .withColumn("sales_moved", F.coalesce("sales_moved", F.lit(0)).cast("bigint")),
            "customers": customers.join(merged, "customer_id", "left_anti").select(customers.columns),
            "pos_transactions": under_kept(tx),
            "segment_memberships": under_kept(memberships).groupBy("customer_id", "segment_id")
                                                          .agg(F.min("assigned_at").alias("assigned_at"))}
