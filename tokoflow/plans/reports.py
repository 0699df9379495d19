"""Report jobs over a folder of tables, with the shop's usual parameters.

Each function takes ``(spark, tables_dir)`` plus optional overrides and
returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog, customers, products, promotions, quality, sales, segments
from ..session import new_run_dir
from ..sources.sinks import publish_snapshot, read_current
from ..sources.tables import Tables

# Clock values of the standard reports: features are measured at AS_OF,
# dashboards look at TODAY, the discount programme started at CUTOFF.
AS_OF = "2025-12-01 00:00:00"
TODAY = "2025-11-30"
CUTOFF = "2025-05-01 00:00:00"
LEDGER_PERIOD = ("2025-11-01", "2025-11-30")
TURNOVER_PERIOD = ("2025-06-01", "2025-11-30")
HISTORY_PERIOD = ("2024-01-01", "2025-11-30")


def rfm(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Recency, frequency and spend of every customer id with a timed sale."""
    return sales.rfm(Tables(spark, tables_dir).pos_transactions, as_of)


def rfm_named(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """RFM of the customers that exist, with their names."""
    t = Tables(spark, tables_dir)
    return sales.rfm_named(t.pos_transactions, t.customers, as_of)


def daily_turnover(spark: SparkSession, tables_dir: str, start=LEDGER_PERIOD[0],
                   end=LEDGER_PERIOD[1]) -> DataFrame:
    """Per day of the period: sales, distinct customers and net turnover, newest first."""
    return sales.daily_turnover(Tables(spark, tables_dir).pos_transactions, start, end, today=TODAY)


def turnover_summary(spark: SparkSession, tables_dir: str, start=TURNOVER_PERIOD[0],
                     end=TURNOVER_PERIOD[1]) -> DataFrame:
    """Net turnover, sales and distinct customers over the whole period."""
    return sales.turnover_summary(Tables(spark, tables_dir).pos_transactions, start, end)


def turnover_report(spark: SparkSession, tables_dir: str, start=TURNOVER_PERIOD[0],
                    end=TURNOVER_PERIOD[1]) -> DataFrame:
    """The turnover report: day rows newest first plus one summary row."""
    return sales.turnover_report(Tables(spark, tables_dir).pos_transactions, start, end)


def turnover_comparison(spark: SparkSession, tables_dir: str, cutoff=CUTOFF) -> DataFrame:
    """Net turnover before and from the discount programme's start, with the change in %."""
    return sales.turnover_comparison(Tables(spark, tables_dir).pos_transactions, cutoff)


def monthly_turnover(spark: SparkSession, tables_dir: str, today=TODAY) -> DataFrame:
    """Net turnover of the whole calendar month containing today."""
    return sales.monthly_turnover(Tables(spark, tables_dir).pos_transactions, today)


def dashboard_kpis(spark: SparkSession, tables_dir: str, today=TODAY) -> DataFrame:
    """Headline figures: products, customers, sales today, low-stock products, month turnover."""
    t = Tables(spark, tables_dir)
    return sales.dashboard_kpis(t.products, t.customers, t.pos_transactions, today)


def daily_counts(spark: SparkSession, tables_dir: str, today=TODAY, days: int = 7) -> DataFrame:
    """Sales on each of the last seven days, zero-filled, with weekday names."""
    return sales.daily_counts(Tables(spark, tables_dir).pos_transactions, today, days)


def receipt_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale: gross from its lines, line count and quantity, beside stored discount and net."""
    t = Tables(spark, tables_dir)
    return sales.receipt_totals(t.pos_transactions, t.transaction_items)


def receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale line with product name and line total at the price it was sold for."""
    t = Tables(spark, tables_dir)
    return sales.receipt_lines(t.pos_transactions, t.transaction_items, t.products, t.customers)


def missing_sales_days(spark: SparkSession, tables_dir: str, start=HISTORY_PERIOD[0],
                       end=HISTORY_PERIOD[1]) -> DataFrame:
    """Calendar days of the period on which nothing was sold."""
    return sales.missing_sales_days(Tables(spark, tables_dir).pos_transactions, start, end)


def approx_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: distinct sales and distinct customers."""
    return sales.approx_daily_customers(Tables(spark, tables_dir).pos_transactions)


def transaction_ledger(spark: SparkSession, tables_dir: str, start=LEDGER_PERIOD[0],
                       end=LEDGER_PERIOD[1]) -> DataFrame:
    """Sales of the period with customer, cashier and gross amount, newest first."""
    t = Tables(spark, tables_dir)
    return sales.transaction_ledger(t.pos_transactions, t.customers, t.app_users, start, end)


def formatted_ledger(spark: SparkSession, tables_dir: str, start=LEDGER_PERIOD[0],
                     end=LEDGER_PERIOD[1]) -> DataFrame:
    """The ledger as export text: rupiah amounts, dates, payment labels, dashes."""
    t = Tables(spark, tables_dir)
    return sales.formatted_ledger(t.pos_transactions, t.customers, t.app_users, start, end)


def recent_transactions(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The newest sales with customer and cashier names."""
    t = Tables(spark, tables_dir)
    return sales.recent_transactions(t.pos_transactions, t.customers, t.app_users, n)


def top_customers(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The customers with the most sales (by count, not spend)."""
    t = Tables(spark, tables_dir)
    return sales.top_customers(t.pos_transactions, t.customers, n)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's sales numbered newest first, in pages of ten."""
    return sales.customer_history(Tables(spark, tables_dir).pos_transactions)


def member_rfm(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """RFM of every membership, members who never bought included (-1, 0, 0)."""
    t = Tables(spark, tables_dir)
    return segments.member_rfm(t.segment_memberships, t.customer_segments, t.customers,
                               t.pos_transactions, as_of)


def segment_profile(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per segment: members and mean, min, max, deviation of recency, frequency, spend."""
    return segments.segment_profile(member_rfm(spark, tables_dir, as_of))


def segment_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per segment, empty segments included."""
    t = Tables(spark, tables_dir)
    return segments.segment_sizes(t.customer_segments, t.segment_memberships)


def segment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment's share of all memberships in whole percent."""
    return segments.segment_share(segment_sizes(spark, tables_dir))


def segment_discount_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount ever given to each segment's current members."""
    t = Tables(spark, tables_dir)
    return segments.segment_discount_total(t.pos_transactions, t.segment_memberships, t.customer_segments)


def rfm_points(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Dashboard scatter points: RFM per segmented buyer with a radius from recency."""
    t = Tables(spark, tables_dir)
    return segments.rfm_points(t.pos_transactions, t.customers, t.segment_memberships,
                               t.customer_segments, as_of)


def never_purchased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers without a single sale."""
    t = Tables(spark, tables_dir)
    return segments.never_purchased(t.customers, t.pos_transactions)


def customer_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with the names of its segments."""
    t = Tables(spark, tables_dir)
    return segments.customer_directory(t.customers, t.segment_memberships, t.customer_segments)


def segment_members(spark: SparkSession, tables_dir: str, segment_id: int = 3) -> DataFrame:
    """Customers in one segment."""
    t = Tables(spark, tables_dir)
    return segments.segment_members(t.customers, t.segment_memberships, segment_id)


def customer_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each membership with the promotions of its segment."""
    t = Tables(spark, tables_dir)
    return segments.customer_offers(t.customers, t.segment_memberships, t.customer_segments, t.promotions)


def promotion_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotions with segment name, colour and a display label for the value."""
    t = Tables(spark, tables_dir)
    return segments.promotion_catalog(t.promotions, t.customer_segments)


def segment_discount_history(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per segment, the newest discounted sales of its members."""
    t = Tables(spark, tables_dir)
    return segments.segment_discount_history(t.pos_transactions, t.customers, t.segment_memberships,
                                             t.customer_segments, n)


def segment_monthly_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales, net and discount totals of each segment's members."""
    t = Tables(spark, tables_dir)
    return segments.segment_monthly_turnover(t.pos_transactions, t.segment_memberships, t.customer_segments)


def customer_profile(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """One row per customer: RFM, segment names and promotion ids, for the till."""
    t = Tables(spark, tables_dir)
    return segments.customer_profile(t.customers, t.pos_transactions, t.segment_memberships,
                                     t.customer_segments, t.promotions, as_of)


def default_promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default promotion of each segment that carries a default name."""
    return segments.default_promotions(Tables(spark, tables_dir).customer_segments)


def rank_clusters(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Current segments ranked by their buyers' mean spend."""
    buyers = member_rfm(spark, tables_dir, as_of).where("frequency > 0")
    return segments.rank_groups(buyers, "segment_id")


def describe_segments(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Description sentences of each segment from its buyers' means."""
    return segments.describe_segments(member_rfm(spark, tables_dir, as_of), "segment_id")


def label_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which segment each cluster rank would use for k = 3, 4 and 5."""
    return segments.label_segments(Tables(spark, tables_dir).customer_segments)


def label_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tier name and colour of each cluster rank for k = 3, 4 and 5."""
    return segments.label_tiers(Tables(spark, tables_dir).customer_segments)


def list_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments by name, numbered."""
    return segments.list_segments(Tables(spark, tables_dir).customer_segments)


# --- master data: search, listings, stock -----------------------------------

def search_customers(spark: SparkSession, tables_dir: str, q: str = "ka") -> DataFrame:
    """Customers whose name or phone holds the search text, numbered by name."""
    return catalog.search_customers(Tables(spark, tables_dir).customers, q)


def quick_search_customers(spark: SparkSession, tables_dir: str, q: str = "ri", n: int = 10) -> DataFrame:
    """Up to ten customers matching the search text at the till."""
    return catalog.quick_search_customers(Tables(spark, tables_dir).customers, q, n)


def search_products(spark: SparkSession, tables_dir: str, q: str = "beras") -> DataFrame:
    """Products whose name, SKU or category holds the search text, numbered by name."""
    return catalog.search_products(Tables(spark, tables_dir).products, q)


def resolve_products(spark: SparkSession, tables_dir: str, terms=tuple(catalog.RESOLVE_TERMS)) -> DataFrame:
    """Products for each till search term: an exact SKU, else up to ten matches."""
    term_rows = spark.createDataFrame([(t,) for t in terms], "term string")
    return catalog.resolve_products(Tables(spark, tables_dir).products, term_rows)


def paginate_customers(spark: SparkSession, tables_dir: str, page: int = 3, per_page: int = 20) -> DataFrame:
    """One page of the customer list with running numbers and the total."""
    return catalog.paginate_customers(Tables(spark, tables_dir).customers, page, per_page)


def list_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application users by role, then username, numbered."""
    return catalog.list_users(Tables(spark, tables_dir).app_users)


def low_stock(spark: SparkSession, tables_dir: str, threshold: int = 10, n: int = 5) -> DataFrame:
    """The products with the least stock under the low-stock threshold."""
    return catalog.low_stock(Tables(spark, tables_dir).products, threshold, n)


def stock_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's stock band: low, medium or ample."""
    return catalog.stock_bands(Tables(spark, tables_dir).products)


# --- data quality ---------------------------------------------------------

def validate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers breaking a form rule, with every rule broken."""
    return quality.validate_customers(Tables(spark, tables_dir).customers)


def validate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products breaking a form rule, with every rule broken."""
    return quality.validate_products(Tables(spark, tables_dir).products)


def validate_promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotions breaking a form rule or naming an unknown segment."""
    t = Tables(spark, tables_dir)
    return quality.validate_promotions(t.promotions, t.customer_segments)


def validate_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments whose name or colour breaks the form rules."""
    return quality.validate_segments(Tables(spark, tables_dir).customer_segments)


def validate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose username, e-mail or role breaks the form rules."""
    return quality.validate_users(Tables(spark, tables_dir).app_users)


def customer_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer edits whose phone or e-mail another customer already holds."""
    t = Tables(spark, tables_dir)
    return quality.customer_conflicts(t.customer_changes, t.customers)


def sku_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product edits whose SKU another product already holds."""
    t = Tables(spark, tables_dir)
    return quality.sku_conflicts(t.product_changes, t.products)


def find_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign keys of sales, lines, memberships and promotions that point at nothing."""
    t = Tables(spark, tables_dir)
    return quality.find_orphans(t.pos_transactions, t.transaction_items, t.segment_memberships,
                                t.promotions, t.customers, t.products, t.app_users, t.customer_segments)


def duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone numbers and e-mails held by more than one customer."""
    return quality.duplicate_customers(Tables(spark, tables_dir).customers)


def segment_member_pages(spark: SparkSession, tables_dir: str, segment_id: int = 3, page: int = 1,
                         per_page: int = 20) -> DataFrame:
    """One page of a segment's member list, by name, with running numbers and the total."""
    t = Tables(spark, tables_dir)
    members = segments.segment_members(t.customers, t.segment_memberships, segment_id)
    return catalog.paginate(members, [F.col("name").asc_nulls_last(), F.col("customer_id")], page, per_page)


def ledger_pages(spark: SparkSession, tables_dir: str, start=LEDGER_PERIOD[0], end=LEDGER_PERIOD[1],
                 page: int = 1, per_page: int = 10) -> DataFrame:
    """One page of the period ledger, newest first, with running numbers and the total."""
    rows = transaction_ledger(spark, tables_dir, start, end)
    return catalog.paginate(rows, [F.col("created_at").desc(), F.col("transaction_id").desc()], page, per_page)


def product_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales, units and turnover of every product, ranked within the month."""
    t = Tables(spark, tables_dir)
    return products.product_turnover(t.pos_transactions, t.transaction_items, t.products)


def restock_plan(spark: SparkSession, tables_dir: str, today=TODAY, days: int = 30) -> DataFrame:
    """Every product by how soon its stock runs out at the recent rate of sale."""
    t = Tables(spark, tables_dir)
    return products.restock_plan(t.products, t.pos_transactions, t.transaction_items, today, days)


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that sell together, with the lift of each pair, as a basis for bundles."""
    t = Tables(spark, tables_dir)
    return products.bought_together(t.pos_transactions, t.transaction_items)


def product_pages(spark: SparkSession, tables_dir: str, per_page: int = 20) -> DataFrame:
    """The whole product list split into the pages of its screen."""
    return products.product_pages(Tables(spark, tables_dir).products, per_page)


def promotion_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of today's promotions would have cost over the whole sales history."""
    t = Tables(spark, tables_dir)
    return promotions.promotion_backtest(t.pos_transactions, t.customers, t.segment_memberships, t.promotions)


def segment_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products each segment's members favour over other customers."""
    t = Tables(spark, tables_dir)
    return products.segment_products(t.pos_transactions, t.transaction_items, t.segment_memberships, t.customer_segments)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers keep buying, and for how much, in the months after their first purchase."""
    return customers.customer_retention(Tables(spark, tables_dir).pos_transactions)


def period_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct customers of every month, quarter and year, answered from stored daily summaries."""
    out_dir = out_dir or new_run_dir(spark, "period_customers")
    publish_snapshot(out_dir, {"daily_customers": customers.daily_customers(Tables(spark, tables_dir).pos_transactions)})
    return customers.period_customers(read_current(spark, out_dir, "daily_customers"))
