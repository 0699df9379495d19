"""Sales operators: RFM features, turnover reports, ledgers and receipts.

A *sale* is one ``pos_transactions`` row; rows repeated by the till are
exact copies of each other (same ``transaction_id``), so every operator
first keeps one row per ``transaction_id``. ``total_amount`` is net of the
discount; ``gross = total_amount + discount_amount``.

The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their names; tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, in_period, month_bounds, ntz, whole_days
from ..functions.formatting import dash_if_blank, payment_label, rupiah
from .windows import running_total

GUEST_NAME = "Pelanggan Umum"  # shown for a sale without a known customer


# What the turnover figures need of a sale.
TURNOVER_COLUMNS = ("transaction_id", "customer_id", "total_amount", "created_at")


def distinct_sales(tx: DataFrame, *columns: str) -> DataFrame:
    """One row per sale, with ``columns`` or all: repeated rows are exact copies of each other.

    ``columns`` must hold ``transaction_id``; only they are read and shuffled.

    ``distinct`` groups on the whole (projected) row, which Spark runs as a
    hash aggregate; keeping one row per key with ``dropDuplicates`` would
    need a sort-based aggregate for the string columns.
    """
    return (tx.select(*columns) if columns else tx).distinct()


def rfm(tx: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and monetary value per customer id with sales.

    Guests (NULL customer) and sales without a time are left out; ``as_of``
    only moves recency, it does not filter rows. Aggregation is partial per
    task before the shuffle on ``customer_id``, so a very busy customer is
    combined map-side.
    """
    sales = distinct_sales(
        tx.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
        .select("transaction_id", "customer_id", "total_amount", "created_at"))
    return (sales.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("frequency"),
                 F.sum("total_amount").alias("monetary"),
                 F.max("created_at").alias("last_purchase"))
            .select("customer_id",
                    whole_days(F.col("last_purchase"), ntz(as_of)).alias("recency"),
                    "frequency", "monetary", "last_purchase"))


RFM_SQL = """
WITH sales AS (
  SELECT DISTINCT * FROM pos_transactions
  WHERE customer_id IS NOT NULL AND created_at IS NOT NULL)
SELECT customer_id,
       CAST(floor(date_diff('microsecond', max(created_at), TIMESTAMP '2025-12-01 00:00:00')
                  / 86400000000.0) AS BIGINT) AS recency,
       count(*) AS frequency,
       sum(total_amount) AS monetary,
       max(created_at) AS last_purchase
FROM sales GROUP BY customer_id
"""


def rfm_named(tx: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """RFM for customers present in ``customers``, with the stored name."""
    return (rfm(tx, as_of).join(customers.select("customer_id", "name"), "customer_id")
            .select("customer_id", "name", "recency", "frequency", "monetary"))


RFM_NAMED_SQL = """
WITH sales AS (
  SELECT DISTINCT * FROM pos_transactions
  WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
r AS (
  SELECT customer_id,
         CAST(floor(date_diff('microsecond', max(created_at), TIMESTAMP '2025-12-01 00:00:00')
                    / 86400000000.0) AS BIGINT) AS recency,
         count(*) AS frequency, sum(total_amount) AS monetary
  FROM sales GROUP BY customer_id)
SELECT r.customer_id, c.name, r.recency, r.frequency, r.monetary
FROM r JOIN customers c ON c.customer_id = r.customer_id
"""


def filter_period(tx: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with ``start <= created_at < end + 1 day`` (either bound optional), pushed to the scan."""
    return tx.where(in_period(F.col("created_at"), start, end))


def period_sales(tx: DataFrame, start=None, end=None, columns: tuple[str, ...] = TURNOVER_COLUMNS) -> DataFrame:
    """Distinct sales with ``start <= created_at < end + 1 day``."""
    return distinct_sales(filter_period(tx, start, end), *columns)


def _turnover_aggregates() -> list[Column]:
    return [F.count(F.lit(1)).alias("transactions"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("total_amount").alias("net_total")]


def daily_turnover(tx: DataFrame, start=None, end=None, today=None) -> DataFrame:
    """Per day with sales: sales, distinct customers and net total, newest first.

    Unless both dates are given the period runs from the first of the month
    of ``today`` to ``today``.
    """
    if start is None or end is None:
        end = as_date(today if today is not None else dt.date.today())
        start = end.replace(day=1)
    return (period_sales(tx, start, end)
            .groupBy(F.to_date("created_at").alias("sale_date"))
            .agg(*_turnover_aggregates())
            .orderBy(F.col("sale_date").desc()))


DAILY_TURNOVER_SQL = """
SELECT CAST(created_at AS DATE) AS sale_date, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers, sum(total_amount) AS net_total
FROM (SELECT DISTINCT * FROM pos_transactions
      WHERE created_at >= TIMESTAMP '2025-11-01' AND created_at < TIMESTAMP '2025-12-01')
GROUP BY 1
"""


def turnover_summary(tx: DataFrame, start=None, end=None) -> DataFrame:
    """One row: net total, sales, and customers distinct over the whole period."""
    zero = F.lit(0).cast("decimal(22,2)")
    return (period_sales(tx, start, end)
            .agg(F.coalesce(F.sum("total_amount"), zero).alias("net_total"),
                 F.count(F.lit(1)).alias("transactions"),
                 F.count_distinct("customer_id").alias("customers")))


TURNOVER_SUMMARY_SQL = """
SELECT coalesce(sum(total_amount), 0) AS net_total, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT * FROM pos_transactions
      WHERE created_at >= TIMESTAMP '2025-06-01' AND created_at < TIMESTAMP '2025-12-01')
"""


def turnover_report(tx: DataFrame, start=None, end=None) -> DataFrame:
    """Day rows newest first, then one summary row with ``sale_date`` NULL.

    The summary counts customers distinct over the whole period; with no
    sales it is the only row, holding zeros.
    """
    sales = period_sales(tx, start, end)
    days = sales.groupBy(F.to_date("created_at").alias("sale_date")).agg(*_turnover_aggregates())
    summary = turnover_summary(sales).select(
        F.lit(None).cast("date").alias("sale_date"), "transactions", "customers", "net_total")
    return (days.unionByName(summary)
            .orderBy(F.col("sale_date").desc_nulls_last()))


TURNOVER_REPORT_SQL = """
WITH s AS (SELECT DISTINCT * FROM pos_transactions
           WHERE created_at >= TIMESTAMP '2025-06-01' AND created_at < TIMESTAMP '2025-12-01')
SELECT CAST(created_at AS DATE) AS sale_date, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers, sum(total_amount) AS net_total
FROM s GROUP BY 1
UNION ALL
SELECT NULL, count(*), count(DISTINCT customer_id), coalesce(sum(total_amount), 0) FROM s
"""


def turnover_comparison(tx: DataFrame, cutoff) -> DataFrame:
    """Net turnover before and from ``cutoff`` in one scan, with the change in %."""
    at = ntz(cutoff)
    zero = F.lit(0).cast("decimal(22,2)")
    sales = distinct_sales(tx.where(F.col("created_at").isNotNull()), *TURNOVER_COLUMNS)
    totals = sales.agg(
        F.coalesce(F.sum(F.when(F.col("created_at") < at, F.col("total_amount"))), zero).alias("before"),
        F.coalesce(F.sum(F.when(F.col("created_at") >= at, F.col("total_amount"))), zero).alias("after"))
    before = F.col("before").cast("double")
    after = F.col("after").cast("double")
    return totals.withColumn(
        "change_pct",
        F.round(F.when(F.col("before") > 0, (after - before) / before * 100.0)
                .when(F.col("after") > 0, F.lit(100.0))
                .otherwise(F.lit(0.0)), 9))


TURNOVER_COMPARISON_SQL = """
WITH t AS (
  SELECT coalesce(sum(CASE WHEN created_at < TIMESTAMP '2025-05-01' THEN total_amount END), 0) AS before,
         coalesce(sum(CASE WHEN created_at >= TIMESTAMP '2025-05-01' THEN total_amount END), 0) AS after
  FROM (SELECT DISTINCT * FROM pos_transactions WHERE created_at IS NOT NULL))
SELECT before, after,
       round(CASE WHEN before > 0 THEN (CAST(after AS DOUBLE) - CAST(before AS DOUBLE)) / CAST(before AS DOUBLE) * 100
                  WHEN after > 0 THEN 100.0 ELSE 0.0 END, 9) AS change_pct
FROM t
"""


def monthly_turnover(tx: DataFrame, today) -> DataFrame:
    """Net turnover of the whole calendar month holding ``today`` (half-open)."""
    start, nxt = month_bounds(today)
    month = distinct_sales(tx.where((F.col("created_at") >= ntz(start)) & (F.col("created_at") < ntz(nxt))),
                           *TURNOVER_COLUMNS)
    return month.agg(F.coalesce(F.sum("total_amount"), F.lit(0).cast("decimal(22,2)")).alias("net_total")) \
        .select(F.lit(start).cast("date").alias("month_start"), "net_total")


MONTHLY_TURNOVER_SQL = """
SELECT DATE '2025-11-01' AS month_start, coalesce(sum(total_amount), 0) AS net_total
FROM (SELECT DISTINCT * FROM pos_transactions
      WHERE created_at >= TIMESTAMP '2025-11-01' AND created_at < TIMESTAMP '2025-12-01')
"""


def dashboard_kpis(products: DataFrame, customers: DataFrame, tx: DataFrame, today,
                   threshold: int = 10) -> DataFrame:
    """One row of headline figures; each part is a one-row aggregate."""
    day = as_date(today)
    start, nxt = month_bounds(day)
    stock = products.agg(F.count(F.lit(1)).alias("products"),
                         F.count_if(F.col("stock") < threshold).alias("low_stock"))
    people = customers.agg(F.count(F.lit(1)).alias("customers"))
    in_month = (F.col("created_at") >= ntz(start)) & (F.col("created_at") < ntz(nxt))
    sales = (distinct_sales(tx.where(in_month), *TURNOVER_COLUMNS)
             .agg(F.count_if(F.to_date("created_at") == F.lit(day)).alias("sales_today"),
                  F.coalesce(F.sum("total_amount"), F.lit(0).cast("decimal(22,2)")).alias("month_turnover")))
    one = F.lit(1).alias("_one")
    return (stock.select("*", one).join(people.select("*", one), "_one")
            .join(sales.select("*", one), "_one")
            .select("products", "customers", "sales_today", "low_stock", "month_turnover"))


DASHBOARD_KPIS_SQL = """
WITH m AS (SELECT DISTINCT * FROM pos_transactions
           WHERE created_at >= TIMESTAMP '2025-11-01' AND created_at < TIMESTAMP '2025-12-01')
SELECT (SELECT count(*) FROM products) AS products,
       (SELECT count(*) FROM customers) AS customers,
       (SELECT count(*) FROM m WHERE CAST(created_at AS DATE) = DATE '2025-11-30') AS sales_today,
       (SELECT count(*) FROM products WHERE stock < 10) AS low_stock,
       (SELECT coalesce(sum(total_amount), 0) FROM m) AS month_turnover
"""


def daily_counts(tx: DataFrame, today, days: int = 7) -> DataFrame:
    """Sales on each of the last ``days`` days, zero-filled, oldest first."""
    day = as_date(today)
    first = day - dt.timedelta(days=days - 1)
    spine = tx.sparkSession.range(days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("sale_date"))
    counts = (period_sales(tx, first, day)
              .groupBy(F.to_date("created_at").alias("sale_date"))
              .agg(F.count(F.lit(1)).alias("transactions")))
    return (spine.join(counts, "sale_date", "left")
            .select("sale_date", F.date_format("sale_date", "EEE").alias("weekday"),
                    F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"))
            .orderBy("sale_date"))


DAILY_COUNTS_SQL = """
WITH spine AS (
  SELECT CAST(d AS DATE) AS sale_date
  FROM range(TIMESTAMP '2025-11-24', TIMESTAMP '2025-12-01', INTERVAL 1 DAY) t(d)),
c AS (
  SELECT CAST(created_at AS DATE) AS sale_date, count(*) AS n
  FROM (SELECT DISTINCT * FROM pos_transactions
        WHERE created_at >= TIMESTAMP '2025-11-24' AND created_at < TIMESTAMP '2025-12-01')
  GROUP BY 1)
SELECT spine.sale_date, strftime(spine.sale_date, '%a') AS weekday, coalesce(c.n, 0) AS transactions
FROM spine LEFT JOIN c USING (sale_date)
"""


def receipt_totals(tx: DataFrame, items: DataFrame) -> DataFrame:
    """Per sale: gross from its lines, line count and quantity; stored discount and net.

    Lines are aggregated per sale before the join (lines of missing sales
    drop out at the join).
    """
    lines = (items.distinct()
             .groupBy("transaction_id")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum("quantity").cast("bigint").alias("quantity"),
                  F.sum(F.col("price") * F.col("quantity")).alias("gross_from_lines")))
    sales = distinct_sales(tx, "transaction_id", "discount_amount", "total_amount")
    return (sales.join(lines, "transaction_id", "left")
            .select("transaction_id",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
                    F.coalesce("gross_from_lines", F.lit(0).cast("decimal(33,2)")).alias("gross_from_lines"),
                    "discount_amount", "total_amount"))


RECEIPT_TOTALS_SQL = """
WITH l AS (
  SELECT transaction_id, count(*) AS lines, sum(quantity) AS quantity,
         sum(price * quantity) AS gross_from_lines
  FROM (SELECT DISTINCT * FROM transaction_items) GROUP BY transaction_id),
s AS (SELECT DISTINCT transaction_id, discount_amount, total_amount FROM pos_transactions)
SELECT s.transaction_id, coalesce(l.lines, 0) AS lines, CAST(coalesce(l.quantity, 0) AS BIGINT) AS quantity,
       coalesce(l.gross_from_lines, 0) AS gross_from_lines, s.discount_amount, s.total_amount
FROM s LEFT JOIN l USING (transaction_id)
"""


def _customer_name(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", F.col("name").alias("customer_name"))


def with_customer_name(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_name``: the stored name, or the guest label when unknown."""
    return (df.join(_customer_name(customers), "customer_id", "left")
            .withColumn("customer_name", F.coalesce("customer_name", F.lit(GUEST_NAME))))


def receipt_lines(tx: DataFrame, items: DataFrame, products: DataFrame,
                  customers: DataFrame) -> DataFrame:
    """Every distinct sale line with product name and ``price x quantity``."""
    sales = with_customer_name(distinct_sales(tx, "transaction_id", "customer_id"), customers)
    return (items.distinct()
            .join(sales, "transaction_id")
            .join(products.select("product_id", "sku", F.col("name").alias("product_name")),
                  "product_id", "left")
            .select("item_id", "transaction_id", "customer_name", "product_id", "sku",
                    "product_name", "quantity", "price",
                    (F.col("price") * F.col("quantity")).alias("line_total")))


RECEIPT_LINES_SQL = """
WITH s AS (SELECT DISTINCT transaction_id, customer_id FROM pos_transactions)
SELECT i.item_id, i.transaction_id, coalesce(c.name, 'Pelanggan Umum') AS customer_name,
       i.product_id, p.sku, p.name AS product_name, i.quantity, i.price,
       i.price * i.quantity AS line_total
FROM (SELECT DISTINCT * FROM transaction_items) i
JOIN s ON s.transaction_id = i.transaction_id
LEFT JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN products p ON p.product_id = i.product_id
"""


def missing_sales_days(tx: DataFrame, start, end) -> DataFrame:
    """Calendar days of ``start..end`` (inclusive) without a single sale."""
    first, last = as_date(start), as_date(end)
    spine = tx.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("sale_date"))
    sold = (tx.where(in_period(F.col("created_at"), first, last))
            .select(F.to_date("created_at").alias("sale_date")).distinct())
    return spine.join(sold, "sale_date", "left_anti")


MISSING_SALES_DAYS_SQL = """
SELECT CAST(d AS DATE) AS sale_date
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (
  SELECT CAST(created_at AS DATE) FROM pos_transactions WHERE created_at IS NOT NULL)
"""


def approx_daily_customers(tx: DataFrame) -> DataFrame:
    """Per day: distinct sales and distinct customers.

    The sales, already shuffled to drop repeats, are counted per day and
    customer and then per day, so both figures are exact after one scan.
    """
    sales = distinct_sales(tx.where(F.col("created_at").isNotNull()), "transaction_id", "customer_id", "created_at")
    per_customer = (sales.groupBy(F.to_date("created_at").alias("sale_date"), "customer_id")
                    .agg(F.count(F.lit(1)).alias("sales")))
    return per_customer.groupBy("sale_date").agg(F.sum("sales").alias("transactions"),
                                                 F.count("customer_id").alias("customers_approx"))


LEDGER_COLUMNS = (*TURNOVER_COLUMNS, "user_id", "discount_amount", "payment_method")


def ledger(tx: DataFrame, customers: DataFrame, users: DataFrame, start=None, end=None,
           extra: tuple[str, ...] = ()) -> DataFrame:
    """Period sales with customer name, cashier and gross; newest first.

    ``extra`` names further columns of the sale to keep.
    """
    sales = period_sales(tx, start, end, (*LEDGER_COLUMNS, *extra))
    return (with_customer_name(sales, customers)
            .join(users.select("user_id", F.col("username").alias("cashier")), "user_id", "left")
            .select("transaction_id", "created_at", "customer_id", "customer_name", "cashier",
                    "payment_method", "total_amount", "discount_amount",
                    (F.col("total_amount") + F.coalesce("discount_amount", F.lit(0))).alias("gross"),
                    *extra)
            .orderBy(F.col("created_at").desc(), F.col("transaction_id").desc()))


def transaction_ledger(tx: DataFrame, customers: DataFrame, users: DataFrame,
                       start=None, end=None) -> DataFrame:
    """The ledger columns shown on screen."""
    return ledger(tx, customers, users, start, end)


TRANSACTION_LEDGER_SQL = """
SELECT s.transaction_id, s.created_at, s.customer_id, coalesce(c.name, 'Pelanggan Umum') AS customer_name,
       u.username AS cashier, s.payment_method, s.total_amount, s.discount_amount,
       s.total_amount + coalesce(s.discount_amount, 0) AS gross
FROM (SELECT DISTINCT * FROM pos_transactions
      WHERE created_at >= TIMESTAMP '2025-11-01' AND created_at < TIMESTAMP '2025-12-01') s
LEFT JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN app_users u ON u.user_id = s.user_id
"""


def formatted_ledger(tx: DataFrame, customers: DataFrame, users: DataFrame,
                     start=None, end=None) -> DataFrame:
    """Ledger rows as text for export: rupiah, day and time, payment labels, dashes."""
    rows = ledger(tx, customers, users, start, end, extra=("notes",))
    return rows.select(
        "transaction_id",
        F.date_format("created_at", "dd/MM/yyyy").alias("date_label"),
        F.date_format("created_at", "HH:mm").alias("time_label"),
        "customer_name", "cashier",
        payment_label(F.col("payment_method")).alias("payment_label"),
        rupiah(F.col("total_amount")).alias("total_label"),
        rupiah(F.col("discount_amount")).alias("discount_label"),
        rupiah(F.col("gross")).alias("gross_label"),
        dash_if_blank(F.col("notes")).alias("notes_label"))


def recent_transactions(tx: DataFrame, customers: DataFrame, users: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest sales (top-k, no full sort) with customer and cashier."""
    newest = (distinct_sales(tx.where(F.col("created_at").isNotNull()), *TURNOVER_COLUMNS, "user_id")
              .orderBy(F.col("created_at").desc(), F.col("transaction_id").desc()).limit(n))
    return (with_customer_name(newest, customers)
            .join(users.select("user_id", F.col("username").alias("cashier")), "user_id", "left")
            .select("transaction_id", "created_at", "customer_name", "cashier", "total_amount"))


RECENT_TRANSACTIONS_SQL = """
SELECT s.transaction_id, s.created_at, coalesce(c.name, 'Pelanggan Umum') AS customer_name,
       u.username AS cashier, s.total_amount
FROM (SELECT DISTINCT * FROM pos_transactions WHERE created_at IS NOT NULL
      ORDER BY created_at DESC, transaction_id DESC LIMIT 5) s
LEFT JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN app_users u ON u.user_id = s.user_id
"""


def top_customers(tx: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` known customers with the most sales; ties by smaller id."""
    counts = (distinct_sales(tx.where(F.col("customer_id").isNotNull())
                             .select("transaction_id", "customer_id"))
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions")))
    return (counts.join(customers.select("customer_id", "name"), "customer_id")
            .orderBy(F.col("transactions").desc(), F.col("customer_id"))
            .limit(n)
            .select("customer_id", "name", "transactions"))


TOP_CUSTOMERS_SQL = """
SELECT c.customer_id, c.name, t.n AS transactions
FROM (SELECT customer_id, count(*) AS n
      FROM (SELECT DISTINCT transaction_id, customer_id FROM pos_transactions
            WHERE customer_id IS NOT NULL) GROUP BY customer_id) t
JOIN customers c ON c.customer_id = t.customer_id
ORDER BY t.n DESC, c.customer_id LIMIT 5
"""


def customer_history(tx: DataFrame, page_size: int = 10) -> DataFrame:
    """Every customer's sales numbered newest first, with page numbers.

    Positions come from per-day buckets of each customer's timeline, so a
    customer with a huge history is numbered across many tasks; sales
    without a time come last.
    """
    sales = distinct_sales(tx.where(F.col("customer_id").isNotNull())
                           .select("customer_id", "transaction_id", "created_at", "total_amount"))
    # Ascending bucket = newest day first; NULL times after every day.
    bucket = F.coalesce(-F.unix_date(F.to_date("created_at")), F.lit(1 << 30))
    numbered = running_total(
        sales.withColumn("_day", bucket), ["customer_id"], "_day",
        [F.col("created_at").desc_nulls_last(), F.col("transaction_id").desc()],
        F.lit(1), "position")
    return numbered.select(
        "customer_id", "transaction_id", "created_at", "total_amount",
        F.col("position").cast("int").alias("position"),
        (F.floor((F.col("position") - 1) / page_size) + 1).cast("int").alias("page"))


CUSTOMER_HISTORY_SQL = """
SELECT customer_id, transaction_id, created_at, total_amount,
       CAST(row_number() OVER (PARTITION BY customer_id
                               ORDER BY created_at DESC NULLS LAST, transaction_id DESC) AS INTEGER) AS position,
       CAST((row_number() OVER (PARTITION BY customer_id
                                ORDER BY created_at DESC NULLS LAST, transaction_id DESC) - 1) // 10 + 1
            AS INTEGER) AS page
FROM (SELECT DISTINCT * FROM pos_transactions WHERE customer_id IS NOT NULL)
"""
