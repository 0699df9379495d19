"""Data quality: form-rule validation, uniqueness conflicts, orphans, duplicates.

Validation lists every broken rule of a row in rule order in one pass.
Conflict and orphan checks are equi-joins; where a key can be very hot
(a product in a tenth of all lines) the child side is counted per key
before it is joined, so the join moves one row per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import (COLOR_PATTERN, PRODUCT_CATEGORIES, PROMOTION_TYPES, USER_ROLES,
                               is_blank, is_empty, length_outside, violations, well_formed_email)


def _broken_only(df: DataFrame, key: str, rules) -> DataFrame:
    return (df.select(key, violations(rules).alias("violations"))
            .where(F.size("violations") > 0))


def customer_rules():
    """Customer form rules in order: name, name length, phone, phone length, e-mail."""
    name, phone, email = F.col("name"), F.col("phone"), F.col("email")
    return [
        ("name_required", is_blank(name)),
        ("name_too_long", F.char_length(name) > 100),
        ("phone_required", is_empty(phone)),
        ("phone_length", ~is_empty(phone) & length_outside(phone, 9, 15)),
        ("email_format", ~is_empty(email) & ~well_formed_email(email)),
    ]


def validate_customers(customers: DataFrame) -> DataFrame:
    """Customers breaking a form rule, with every broken rule."""
    return _broken_only(customers, "customer_id", customer_rules())


VALIDATE_CUSTOMERS_SQL = """
SELECT customer_id, v AS violations FROM (
  SELECT customer_id, list_filter([
    CASE WHEN name IS NULL OR trim(name, ' ') = '' THEN 'name_required' END,
    CASE WHEN length(name) > 100 THEN 'name_too_long' END,
    CASE WHEN phone IS NULL OR phone = '' THEN 'phone_required' END,
    CASE WHEN phone <> '' AND (length(phone) < 9 OR length(phone) > 15) THEN 'phone_length' END,
    CASE WHEN email <> '' AND NOT regexp_matches(email, '^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$') THEN 'email_format' END
  ], lambda x: x IS NOT NULL) AS v FROM customers)
WHERE len(v) > 0
"""


def product_rules(categories=PRODUCT_CATEGORIES):
    """Product form rules in order; zero price and stock are allowed."""
    sku, name = F.col("sku"), F.col("name")
    price, stock = F.col("price"), F.col("stock")
    return [
        ("sku_required", is_blank(sku)),
        ("sku_too_long", F.char_length(sku) > 50),
        ("name_required", is_blank(name)),
        ("name_too_long", F.char_length(name) > 100),
        ("price_required", price.isNull()),
        ("price_negative", price < 0),
        ("stock_required", stock.isNull()),
        ("stock_negative", stock < 0),
        ("category", F.col("category").isNull() | ~F.col("category").isin(*categories)),
        ("unit_required", is_empty(F.col("unit"))),
    ]


def validate_products(products: DataFrame, categories=PRODUCT_CATEGORIES) -> DataFrame:
    """Products breaking a form rule, with every broken rule."""
    return _broken_only(products, "product_id", product_rules(categories))


VALIDATE_PRODUCTS_SQL = """
SELECT product_id, v AS violations FROM (
  SELECT product_id, list_filter([
    CASE WHEN sku IS NULL OR trim(sku, ' ') = '' THEN 'sku_required' END,
    CASE WHEN length(sku) > 50 THEN 'sku_too_long' END,
    CASE WHEN name IS NULL OR trim(name, ' ') = '' THEN 'name_required' END,
    CASE WHEN length(name) > 100 THEN 'name_too_long' END,
    CASE WHEN price IS NULL THEN 'price_required' END,
    CASE WHEN price < 0 THEN 'price_negative' END,
    CASE WHEN stock IS NULL THEN 'stock_required' END,
    CASE WHEN stock < 0 THEN 'stock_negative' END,
    CASE WHEN category IS NULL OR category NOT IN
      ('makanan', 'minuman', 'elektronik', 'pakaian', 'sembako', 'lainnya') THEN 'category' END,
    CASE WHEN unit IS NULL OR unit = '' THEN 'unit_required' END
  ], lambda x: x IS NOT NULL) AS v FROM products)
WHERE len(v) > 0
"""


def validate_promotions(promotions: DataFrame, segments: DataFrame) -> DataFrame:
    """Promotions naming an unknown segment or breaking a form rule."""
    known = segments.select("segment_id", F.lit(True).alias("_known")).distinct()
    kind, value = F.col("promotion_type"), F.col("promotion_value")
    rules = [
        ("unknown_segment", F.col("_known").isNull()),
        ("type", kind.isNull() | ~kind.isin(*PROMOTION_TYPES)),
        ("value_negative", value < 0),
        ("percent_over_100", (kind == "percentage_discount") & (value > 100)),
    ]
    return _broken_only(promotions.join(known, "segment_id", "left"), "promotion_id", rules)


VALIDATE_PROMOTIONS_SQL = """
SELECT promotion_id, v AS violations FROM (
  SELECT promotion_id, list_filter([
    CASE WHEN segment_id NOT IN (SELECT segment_id FROM customer_segments) THEN 'unknown_segment' END,
    CASE WHEN promotion_type NOT IN ('percentage_discount', 'fixed_discount') THEN 'type' END,
    CASE WHEN promotion_value < 0 THEN 'value_negative' END,
    CASE WHEN promotion_type = 'percentage_discount' AND promotion_value > 100 THEN 'percent_over_100' END
  ], lambda x: x IS NOT NULL) AS v FROM promotions)
WHERE len(v) > 0
"""


def validate_segments(segments: DataFrame) -> DataFrame:
    """Segments whose name length or colour breaks the form rules."""
    color = F.col("color")
    rules = [
        ("name_length", length_outside(F.col("segment_name"), 3, 50)),
        ("color", color.isNull() | ~color.rlike(COLOR_PATTERN)),
    ]
    return _broken_only(segments, "segment_id", rules)


VALIDATE_SEGMENTS_SQL = """
SELECT segment_id, v AS violations FROM (
  SELECT segment_id, list_filter([
    CASE WHEN length(segment_name) < 3 OR length(segment_name) > 50 THEN 'name_length' END,
    CASE WHEN color IS NULL OR NOT regexp_matches(color, '^#([0-9a-fA-F]{3}|[0-9a-fA-F]{6})$') THEN 'color' END
  ], lambda x: x IS NOT NULL) AS v FROM customer_segments)
WHERE len(v) > 0
"""


def validate_users(users: DataFrame) -> DataFrame:
    """Users whose username, e-mail or role breaks the form rules."""
    email, role = F.col("email"), F.col("role")
    rules = [
        ("username_length", length_outside(F.col("username"), 4, 25)),
        ("email_format", is_empty(email) | ~well_formed_email(email)),
        ("role", role.isNull() | ~role.isin(*USER_ROLES)),
    ]
    return _broken_only(users, "user_id", rules)


VALIDATE_USERS_SQL = """
SELECT user_id, v AS violations FROM (
  SELECT user_id, list_filter([
    CASE WHEN length(username) < 4 OR length(username) > 25 THEN 'username_length' END,
    CASE WHEN email IS NULL OR email = '' OR NOT regexp_matches(email, '^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$')
         THEN 'email_format' END,
    CASE WHEN role IS NULL OR role NOT IN ('cashier', 'admin') THEN 'role' END
  ], lambda x: x IS NOT NULL) AS v FROM app_users)
WHERE len(v) > 0
"""


def _other_holders(changes: DataFrame, table: DataFrame, key: str, field: str,
                   value_ok) -> DataFrame:
    """Rows of ``table`` other than the change's own that hold the change's value."""
    held = table.select(F.col(key).alias("other_id"), F.col(field).alias("_value"))
    return (changes.where(value_ok(F.col(field)))
            .select("change_id", F.col(key).alias("_own"), F.col(field).alias("_value"))
            .join(held, "_value")
            .where(F.col("_own").isNull() | (F.col("_own") != F.col("other_id")))
            .select("change_id", F.lit(field).alias("field"), "other_id"))


def customer_conflicts(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Upserts whose phone or non-empty e-mail another customer already holds."""
    upserts = changes.where(F.col("op") == "upsert")
    phone = _other_holders(upserts, customers, "customer_id", "phone", lambda c: c.isNotNull())
    email = _other_holders(upserts, customers, "customer_id", "email", lambda c: c.isNotNull() & (c != ""))
    return phone.unionByName(email).withColumnRenamed("other_id", "other_customer_id")


CUSTOMER_CONFLICTS_SQL = """
SELECT ch.change_id, 'phone' AS field, c.customer_id AS other_customer_id
FROM customer_changes ch JOIN customers c ON c.phone = ch.phone
WHERE ch.op = 'upsert' AND (ch.customer_id IS NULL OR ch.customer_id <> c.customer_id)
UNION ALL
SELECT ch.change_id, 'email', c.customer_id
FROM customer_changes ch JOIN customers c ON c.email = ch.email
WHERE ch.op = 'upsert' AND ch.email <> '' AND (ch.customer_id IS NULL OR ch.customer_id <> c.customer_id)
"""


def sku_conflicts(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Upserts whose SKU another product already holds."""
    upserts = changes.where(F.col("op") == "upsert")
    return (_other_holders(upserts, products, "product_id", "sku", lambda c: c.isNotNull())
            .select("change_id", F.col("other_id").alias("other_product_id")))


SKU_CONFLICTS_SQL = """
SELECT ch.change_id, p.product_id AS other_product_id
FROM product_changes ch JOIN products p ON p.sku = ch.sku
WHERE ch.op = 'upsert' AND (ch.product_id IS NULL OR ch.product_id <> p.product_id)
"""


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
            relation: str) -> DataFrame:
    """Values of ``child.column`` with no parent row, and how many child rows hold each.

    Child rows are counted per value first (map-side combined), so a hot
    key costs one row in the anti-join.
    """
    counts = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("missing_id")).agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.select(F.col(parent_key).alias("missing_id"))
    return (counts.join(keys, "missing_id", "left_anti")
            .select(F.lit(relation).alias("relation"), "missing_id", "rows"))


def find_orphans(tx: DataFrame, items: DataFrame, memberships: DataFrame, promotions: DataFrame,
                 customers: DataFrame, products: DataFrame, users: DataFrame,
                 segments: DataFrame) -> DataFrame:
    """Foreign keys that point at nothing, across sales, memberships and promotions."""
    checks = [
        orphans(tx, "customer_id", customers, "customer_id", "pos_transactions.customer_id"),
        orphans(tx, "user_id", users, "user_id", "pos_transactions.user_id"),
        orphans(items, "transaction_id", tx, "transaction_id", "transaction_items.transaction_id"),
        orphans(items, "product_id", products, "product_id", "transaction_items.product_id"),
        orphans(memberships, "customer_id", customers, "customer_id", "segment_memberships.customer_id"),
        orphans(memberships, "segment_id", segments, "segment_id", "segment_memberships.segment_id"),
        orphans(promotions, "segment_id", segments, "segment_id", "promotions.segment_id"),
    ]
    return reduce(DataFrame.unionByName, checks)


FIND_ORPHANS_SQL = """
SELECT 'pos_transactions.customer_id' AS relation, customer_id AS missing_id, count(*) AS rows
FROM pos_transactions WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
GROUP BY 2
UNION ALL
SELECT 'pos_transactions.user_id', user_id, count(*) FROM pos_transactions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users) GROUP BY 2
UNION ALL
SELECT 'transaction_items.transaction_id', transaction_id, count(*) FROM transaction_items
WHERE transaction_id NOT IN (SELECT transaction_id FROM pos_transactions) GROUP BY 2
UNION ALL
SELECT 'transaction_items.product_id', product_id, count(*) FROM transaction_items
WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY 2
UNION ALL
SELECT 'segment_memberships.customer_id', customer_id, count(*) FROM segment_memberships
WHERE customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY 2
UNION ALL
SELECT 'segment_memberships.segment_id', segment_id, count(*) FROM segment_memberships
WHERE segment_id NOT IN (SELECT segment_id FROM customer_segments) GROUP BY 2
UNION ALL
SELECT 'promotions.segment_id', segment_id, count(*) FROM promotions
WHERE segment_id NOT IN (SELECT segment_id FROM customer_segments) GROUP BY 2
"""


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Phone numbers and non-empty e-mails held by two or more customers."""
    def shared(field: str, keep) -> DataFrame:
        return (customers.where(keep(F.col(field)))
                .groupBy(F.col(field).alias("value"))
                .agg(F.count(F.lit(1)).alias("holders"),
                     F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
                .where(F.col("holders") >= 2)
                .select(F.lit(field).alias("field"), "value", "holders", "customer_ids"))
    return shared("phone", lambda c: c.isNotNull()).unionByName(
        shared("email", lambda c: c.isNotNull() & (c != "")))


DUPLICATE_CUSTOMERS_SQL = """
SELECT 'phone' AS field, phone AS value, count(*) AS holders, list(customer_id ORDER BY customer_id) AS customer_ids
FROM customers WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) >= 2
UNION ALL
SELECT 'email', email, count(*), list(customer_id ORDER BY customer_id)
FROM customers WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING count(*) >= 2
"""


def find_conflicts(changes: DataFrame, table: DataFrame, key: str, field: str,
                   keep=lambda c: c.isNotNull()) -> DataFrame:
    """Changes whose ``field`` value is held by another row of ``table`` (not the change's own key).

    One row per (change_id, other id). ``keep`` says which values can
    conflict at all (for example, non-empty e-mails).
    """
    return (_other_holders(changes, table, key, field, keep)
            .select("change_id", "field", F.col("other_id").alias(f"other_{key}")))


def batch_duplicates(changes: DataFrame, field: str, keep=lambda c: c.isNotNull()) -> DataFrame:
    """Changes whose ``field`` value another change of the same batch also carries.

    Values are counted with an aggregate (combined map-side) and joined
    back, so a value carried by very many changes is one counted row.
    """
    rows = changes.where(keep(F.col(field)))
    shared = rows.groupBy(field).agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    return rows.join(shared, field).select("change_id", F.lit(field).alias("field"),
                                            F.col(field).cast("string").alias("value"), "holders")
