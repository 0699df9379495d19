"""Master-data lookups: customer and product search, paging, listings, stock.

Searches are case-insensitive substring matches in which '%' and '_' act
as wildcards, exactly as a SQL ``ILIKE '%term%'`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.formatting import dash_if_blank
from ..functions.text import any_contains_ci
from .windows import numbered


def search_customers(customers: DataFrame, q: str) -> DataFrame:
    """Customers whose name or phone holds ``q``, numbered by (name, id).

    An empty ``q`` lists every customer. Numbering is distributed (see
    :func:`numbered`), so a search that matches everyone still spreads
    over all tasks.
    """
    rows = customers.select("customer_id", "name", "phone", "email")
    if q:
        rows = rows.where(any_contains_ci([F.col("name"), F.col("phone")], q))
    return numbered(rows, [F.col("name").asc_nulls_last(), F.col("customer_id")])


SEARCH_CUSTOMERS_SQL = """
SELECT customer_id, name, phone, email,
       CAST(row_number() OVER (ORDER BY name, customer_id) AS INTEGER) AS position
FROM customers WHERE name ILIKE '%ka%' OR phone ILIKE '%ka%'
"""


def quick_search_customers(customers: DataFrame, q: str, n: int = 10) -> DataFrame:
    """Up to ``n`` customers matching ``q`` in name, phone or email; none for empty ``q``."""
    rows = customers.select("customer_id", "name", "phone", "email")
    if not q:
        return rows.limit(0)
    return (rows.where(any_contains_ci([F.col("name"), F.col("phone"), F.col("email")], q))
            .orderBy(F.col("name").asc_nulls_last(), F.col("customer_id")).limit(n)
            .withColumn("email", dash_if_blank(F.col("email"))))


QUICK_SEARCH_CUSTOMERS_SQL = """
SELECT customer_id, name, phone, CASE WHEN email IS NULL OR email = '' THEN '-' ELSE email END AS email
FROM customers WHERE name ILIKE '%ri%' OR phone ILIKE '%ri%' OR email ILIKE '%ri%'
ORDER BY name, customer_id LIMIT 10
"""


def search_products(products: DataFrame, q: str) -> DataFrame:
    """Products whose name, SKU or category holds ``q``, numbered by (name, id)."""
    rows = products.select("product_id", "sku", "name", "category", "price", "stock")
    if q:
        rows = rows.where(any_contains_ci([F.col("name"), F.col("sku"), F.col("category")], q))
    return numbered(rows, [F.col("name").asc_nulls_last(), F.col("product_id")])


SEARCH_PRODUCTS_SQL = """
SELECT product_id, sku, name, category, price, stock,
       CAST(row_number() OVER (ORDER BY name, product_id) AS INTEGER) AS position
FROM products WHERE name ILIKE '%beras%' OR sku ILIKE '%beras%' OR category ILIKE '%beras%'
"""

# Longest piece of a term used as its index key (a trigram).
GRAM = 3


def search_grams(text, n: int):
    """Array of all length-``n`` substrings of ``lower(text)`` (NULL-safe, empty if shorter)."""
    low = F.lower(F.coalesce(text, F.lit("")))
    count = F.char_length(low) - n + 1
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
                                         lambda i: F.substring(low, i, F.lit(n)))) \
        .otherwise(F.array().cast("array<string>"))


def term_keys(terms: DataFrame) -> DataFrame:
    """Each term with its index key: up to GRAM leading characters of its longest literal piece."""
    pieces = F.split(F.lower(F.col("term")), "[%_]")
    longest = F.array_sort(pieces, lambda a, b: F.char_length(b) - F.char_length(a))[0]
    size = F.least(F.char_length(longest), F.lit(GRAM))
    return terms.select("term", F.when(size > 0, size).alias("n"),
                        F.when(size > 0, F.substring(longest, 1, size)).alias("gram"))


def _substring_matches(catalog: DataFrame, keyed: DataFrame) -> DataFrame:
    """(term, product) pairs where the term occurs in name or SKU, via an n-gram equi-join."""
    sizes = [r["n"] for r in keyed.select("n").distinct().collect()]   # at most GRAM values
    grams = None
    for n in sizes:
        part = catalog.select("product_id", F.lit(n).alias("n"), F.explode(
            F.array_distinct(F.concat(search_grams(F.col("name"), n), search_grams(F.col("sku"), n)))).alias("gram"))
        grams = part if grams is None else grams.unionByName(part)
    if grams is None:
        return None
    like = F.concat(F.lit("%"), F.replace(F.col("term"), F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    candidates = keyed.join(grams, ["n", "gram"]).select("term", "product_id").distinct()
    return (candidates.join(catalog, "product_id")
            .where(F.coalesce(F.ilike(F.col("name"), like), F.lit(False))
                   | F.coalesce(F.ilike(F.col("sku"), like), F.lit(False))))


def _length_matches(catalog: DataFrame, open_terms: DataFrame, n: int) -> DataFrame:
    """First ``n`` or more products by name for terms of wildcards only.

    Such a term asks for a name or SKU of at least as many characters as it
    has '_'. The first ``n`` products of every text length hold the first
    ``n`` of any least length; each is listed under all lengths it reaches.
    """
    by_name = Window.partitionBy("length").orderBy(F.col("name").asc_nulls_last(), F.col("product_id"))
    first = (catalog.withColumn("length", F.greatest(F.char_length("name"), F.char_length("sku")))
             .where(F.col("length").isNotNull())
             .withColumn("_rank", F.row_number().over(by_name)).where(F.col("_rank") <= n))
    reached = first.select("product_id", "sku", "name",
                           F.explode(F.sequence(F.lit(0), F.col("length"))).alias("length"))
    return (open_terms.select("term", F.char_length(F.replace(F.col("term"), F.lit("%"), F.lit(""))).alias("length"))
            .join(reached, "length").select("term", "product_id", "sku", "name"))


def resolve_products(products: DataFrame, terms: DataFrame, n: int = 10) -> DataFrame:
    """Resolve search terms to products.

    An exact SKU match wins alone (the lowest product id if a SKU repeats);
    other non-empty terms get up to ``n`` products whose name or SKU holds
    the term, ignoring case, by (name, id). Exact matches are an equi-join
    on the SKU. Substring candidates come from an equi-join on character
    n-grams: a term's key is (up to) the first three characters of its
    longest literal piece, every product contributes the n-grams of its
    name and SKU, and candidates are then checked with ILIKE, so no
    product is paired with a term it shares no key with. Terms of wildcards
    only are joined on text length.
    """
    term_rows = terms.select(F.col("term").cast("string").alias("term")).where(
        F.col("term").isNotNull() & (F.col("term") != "")).distinct()
    catalog = products.select("product_id", "sku", "name")
    exact = (term_rows.join(catalog, term_rows.term == catalog.sku)
             .withColumn("_rank", F.row_number().over(Window.partitionBy("term").orderBy("product_id")))
             .where("_rank = 1")
             .select("term", F.lit(1).alias("position"), "product_id", "sku", "name"))
    keyed = term_keys(term_rows.join(exact.select("term"), "term", "left_anti"))
    matched = _length_matches(catalog, keyed.where(F.col("gram").isNull()), n)
    by_gram = _substring_matches(catalog, keyed.where(F.col("gram").isNotNull()))
    if by_gram is not None:
        matched = matched.unionByName(by_gram.select(matched.columns))
    first = Window.partitionBy("term").orderBy(F.col("name").asc_nulls_last(), F.col("product_id"))
    subs = (matched.withColumn("position", F.row_number().over(first))
            .where(F.col("position") <= n)
            .select("term", "position", "product_id", "sku", "name"))
    return exact.unionByName(subs).withColumn("position", F.col("position").cast("int"))


RESOLVE_TERMS = ["PRD-007", "prd-007", "beras", "PRD-01", "", "zzzz"]

RESOLVE_PRODUCTS_SQL = """
WITH t(term) AS (VALUES ('PRD-007'), ('prd-007'), ('beras'), ('PRD-01'), (''), ('zzzz')),
exact AS (
  SELECT t.term, 1 AS position, p.product_id, p.sku, p.name,
         row_number() OVER (PARTITION BY t.term ORDER BY p.product_id) AS r
  FROM t JOIN products p ON p.sku = t.term WHERE t.term <> ''),
subs AS (
  SELECT t.term, row_number() OVER (PARTITION BY t.term ORDER BY p.name, p.product_id) AS position,
         p.product_id, p.sku, p.name
  FROM t JOIN products p ON (p.name ILIKE '%' || t.term || '%' OR p.sku ILIKE '%' || t.term || '%')
  WHERE t.term <> '' AND t.term NOT IN (SELECT term FROM exact))
SELECT term, position, product_id, sku, name FROM exact WHERE r = 1
UNION ALL
SELECT term, CAST(position AS INTEGER), product_id, sku, name FROM subs WHERE position <= 10
"""


def paginate(df: DataFrame, order: list, page: int, per_page: int) -> DataFrame:
    """Page ``page`` (1-based) of ``df`` in ``order``, with ``row_number`` and ``total``.

    The page is a top-k with an offset (no full sort); the total is a
    global count. Past the end the page is empty.
    """
    skip = (page - 1) * per_page
    rows = df.orderBy(*order).offset(skip).limit(per_page)
    total = df.agg(F.count(F.lit(1)).alias("total"), F.lit(1).alias("_one"))
    in_page = Window.orderBy(*order)
    return (rows.withColumn("row_number", (F.row_number().over(in_page) + skip).cast("bigint"))
            .withColumn("_one", F.lit(1))
            .join(total, "_one").drop("_one"))


def paginate_customers(customers: DataFrame, page: int = 3, per_page: int = 20) -> DataFrame:
    """One page of the customer list ordered by (name, id)."""
    rows = customers.select("customer_id", "name")
    return paginate(rows, [F.col("name").asc_nulls_last(), F.col("customer_id")], page, per_page)


PAGINATE_CUSTOMERS_SQL = """
SELECT customer_id, name, rn AS row_number, (SELECT count(*) FROM customers) AS total
FROM (SELECT customer_id, name, row_number() OVER (ORDER BY name, customer_id) AS rn FROM customers)
WHERE rn BETWEEN 41 AND 60
"""


def list_users(users: DataFrame) -> DataFrame:
    """Users by role, then username (exact order), then id; numbered from 1."""
    return numbered(users.select("user_id", "username", "email", "role"),
                    [F.col("role").asc_nulls_last(), F.col("username").asc_nulls_last(), F.col("user_id")])


LIST_USERS_SQL = """
SELECT user_id, username, email, role,
       CAST(row_number() OVER (ORDER BY role NULLS LAST, username NULLS LAST, user_id) AS INTEGER) AS position
FROM app_users
"""


def low_stock(products: DataFrame, threshold: int = 10, n: int = 5) -> DataFrame:
    """The ``n`` products with least stock under ``threshold`` (NULL stock left out)."""
    return (products.where(F.col("stock") < threshold)
            .orderBy("stock", "product_id").limit(n)
            .select("product_id", "sku", "name", "stock"))


LOW_STOCK_SQL = """
SELECT product_id, sku, name, stock FROM products WHERE stock < 10
ORDER BY stock, product_id LIMIT 5
"""


def stock_bands(products: DataFrame) -> DataFrame:
    """'low' under 10, 'medium' under 50, else 'ample'; NULL stock has no band."""
    stock = F.col("stock")
    return products.select(
        "product_id", "stock",
        F.when(stock.isNull(), F.lit(None).cast("string"))
        .when(stock < 10, "low").when(stock < 50, "medium").otherwise("ample").alias("band"))


STOCK_BANDS_SQL = """
SELECT product_id, stock,
       CASE WHEN stock IS NULL THEN NULL WHEN stock < 10 THEN 'low'
            WHEN stock < 50 THEN 'medium' ELSE 'ample' END AS band
FROM products
"""


def lookup_rows(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` for each requested key, with ``found`` false for a miss.

    One row per requested key (repeated keys once); the table's columns are
    NULL for a miss.
    """
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return (wanted.join(table.withColumn("found", F.lit(True)), key, "left")
            .withColumn("found", F.coalesce("found", F.lit(False))))


SEGMENT_MEMBER_PAGES_SQL = """
WITH m AS (SELECT customer_id, name, phone, email FROM customers c
           WHERE EXISTS (SELECT 1 FROM segment_memberships s WHERE s.customer_id = c.customer_id
                         AND s.segment_id = 3)),
n AS (SELECT *, row_number() OVER (ORDER BY name, customer_id) AS rn FROM m)
SELECT customer_id, name, phone, email, rn AS row_number, (SELECT count(*) FROM m) AS total
FROM n WHERE rn BETWEEN 1 AND 20
"""

LEDGER_PAGES_SQL = """
WITH l AS (
  SELECT s.transaction_id, s.created_at, s.customer_id, coalesce(c.name, 'Pelanggan Umum') AS customer_name,
         u.username AS cashier, s.payment_method, s.total_amount, s.discount_amount,
         s.total_amount + coalesce(s.discount_amount, 0) AS gross
  FROM (SELECT DISTINCT * FROM pos_transactions
        WHERE created_at >= TIMESTAMP '2025-11-01' AND created_at < TIMESTAMP '2025-12-01') s
  LEFT JOIN customers c ON c.customer_id = s.customer_id
  LEFT JOIN app_users u ON u.user_id = s.user_id),
n AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, transaction_id DESC) AS rn FROM l)
SELECT transaction_id, created_at, customer_id, customer_name, cashier, payment_method, total_amount,
       discount_amount, gross, rn AS row_number, (SELECT count(*) FROM l) AS total
FROM n WHERE rn BETWEEN 1 AND 10
"""
