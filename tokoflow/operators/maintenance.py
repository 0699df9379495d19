"""Master-data maintenance: apply back-office change tables to customers and products.

A change table holds edits (``op = 'upsert'``) and deletions (``op =
'delete'``) with the time they were made. Upserts keep the latest change
per key (by ``changed_at``, then ``change_id``), validate it, refuse
values another row already holds, and merge the rest; new rows get fresh
ids above the current maximum. Deletions are refused while sales refer to
the row; a deleted customer's memberships go with it.

Latest-per-key and first-holder-per-value are found with ``max_by``/
``min`` aggregates, which combine map-side, so a key edited very often or
a value shared by very many rows never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import (COLOR_PATTERN, PRODUCT_CATEGORIES, PROMOTION_TYPES, USER_ROLES, is_blank,
                               is_empty, is_white, length_outside, well_formed_email)
from ..session import materialize
from .ordered_edits import after_edits, apply_in_order
from .windows import numbered


def _considered(upserts: DataFrame, key: str) -> DataFrame:
    """Upserts marked ``_considered``: the latest per non-null key, and every new row."""
    latest = (upserts.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by("change_id", F.struct("changed_at", "change_id")).alias("_latest")))
    return (upserts.join(latest, key, "left")
            .withColumn("_considered", F.col(key).isNull() | (F.col("change_id") == F.col("_latest")))
            .drop("_latest"))


def _value_taken(considered: DataFrame, table: DataFrame, key: str, field: str, usable) -> DataFrame:
    """``change_id`` of considered changes whose ``field`` another row or earlier change holds."""
    mine = considered.where(usable(F.col(field))).select("change_id", key, "changed_at", field)
    # The lowest and highest holder tell whether anyone else holds the value,
    # however many rows share it.
    held = table.where(usable(F.col(field))).groupBy(field).agg(F.min(key).alias("_low"), F.max(key).alias("_high"))
    by_table = (mine.join(held, field)
                .where(F.col(key).isNull() | (F.col(key) != F.col("_low")) | (F.col(key) != F.col("_high")))
                .select("change_id"))
    first = mine.groupBy(field).agg(F.min(F.struct("changed_at", "change_id")).alias("_first"))
    by_change = (mine.join(first, field)
                 .where(F.col("_first.change_id") != F.col("change_id"))
                 .select("change_id"))
    return by_table.unionByName(by_change).distinct().withColumn(f"_{field}_taken", F.lit(True))


def _outcomes(changes: DataFrame, table: DataFrame, key: str,
              rules: list[tuple[str, Column]], unique: list[tuple[str, object]],
              entity: str | None = None) -> DataFrame:
    upserts = changes.where(F.col("op") == "upsert")
    considered = _considered(upserts, key)
    known = table.select(key, F.lit(True).alias("_known"))
    flagged = considered.join(known, key, "left")
    for field, usable in unique:
        flagged = flagged.join(_value_taken(considered.where("_considered"), table, key, field, usable),
                               "change_id", "left")
    entity = entity or key.removesuffix("_id")
    checks = ([(f"unknown_{entity}", F.col(key).isNotNull() & F.col("_known").isNull())]
              + rules + [(f"{field}_taken", F.col(f"_{field}_taken")) for field, _ in unique])
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]))
    return (flagged
            .withColumn("reasons", F.when(F.col("_considered"), reasons)
                        .otherwise(F.array().cast("array<string>")))
            .withColumn("outcome", F.when(~F.col("_considered"), F.lit("superseded"))
                        .when(F.size("reasons") > 0, F.lit("rejected")).otherwise(F.lit("applied"))))


def _assign_new_ids(decided: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Give applied new rows ids above the table's maximum, in ``change_id`` order."""
    top = table.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top"), F.lit(1).alias("_one"))
    fresh = numbered(decided.where(F.col(key).isNull() & (F.col("outcome") == "applied"))
                     .select("change_id"), [F.col("change_id")], "_n")
    fresh = (fresh.withColumn("_one", F.lit(1)).join(top, "_one")
             .select("change_id", (F.col("_top") + F.col("_n")).alias("_new_id")))
    return (decided.join(fresh, "change_id", "left")
            .withColumn(key, F.coalesce(F.col(key), F.col("_new_id"))).drop("_new_id"))


def customer_upserts(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer upsert with its outcome and reasons; applied new rows get ids."""
    name, phone, email = F.col("name"), F.col("phone"), F.col("email")
    rules = [
        ("name", is_blank(name) | (F.char_length(name) > 100)),
        ("phone", length_outside(phone, 9, 15)),
        ("email", ~is_empty(email) & ~well_formed_email(email)),
    ]
    unique = [("phone", lambda c: c.isNotNull()), ("email", lambda c: c.isNotNull() & (c != ""))]
    return upserts(changes, customers, "customer_id", rules, unique)


def product_upserts(changes: DataFrame, products: DataFrame,
                    categories=PRODUCT_CATEGORIES) -> DataFrame:
    """Every product upsert with its outcome and reasons; applied new rows get ids."""
    sku, name = F.col("sku"), F.col("name")
    rules = [
        ("sku", is_white(sku) | (F.char_length(sku) > 50)),
        ("name", is_white(name) | (F.char_length(name) > 100)),
        ("price", F.col("price").isNull() | (F.col("price") < 0)),
        ("stock", F.col("stock").isNull() | (F.col("stock") < 0)),
        ("category", F.col("category").isNull() | ~F.col("category").isin(*categories)),
        ("unit", is_empty(F.col("unit"))),
    ]
    unique = [("sku", lambda c: c.isNotNull())]
    return upserts(changes, products, "product_id", rules, unique)


def upserts(changes: DataFrame, table: DataFrame, key: str, rules: list[tuple[str, Column]],
            unique: list[tuple[str, object]], entity: str | None = None) -> DataFrame:
    """Outcome of every upsert of a change table against ``table``.

    The latest change per key is considered (by ``changed_at``, then
    ``change_id``); it is rejected with every broken rule of ``rules``, an
    unknown key, and each ``unique`` field whose value another row or an
    earlier considered change holds. Applied new rows get fresh ids.
    """
    outcomes = materialize(_outcomes(changes, table, key, rules, unique, entity), "upsert_outcomes")
    return _assign_new_ids(outcomes, table, key)


def promotion_upserts(changes: DataFrame, promotions: DataFrame, segments: DataFrame) -> DataFrame:
    """Promotion edits: known segment, known type, value >= 0 and <= 100 for a
    percentage, and at most one promotion per segment."""
    known = segments.select("segment_id", F.lit(True).alias("_segment"))
    kind, value = F.col("promotion_type"), F.col("promotion_value")
    rules = [
        ("segment", F.col("segment_id").isNull() | F.col("_segment").isNull()),
        ("type", kind.isNull() | ~kind.isin(*PROMOTION_TYPES)),
        ("value", value.isNull() | (value < 0)),
        ("percent_over_100", (kind == "percentage_discount") & (value > 100)),
    ]
    return upserts(changes.join(known, "segment_id", "left"), promotions, "promotion_id", rules,
                   [("segment_id", lambda c: c.isNotNull())]).drop("_segment")


def segment_upserts(changes: DataFrame, segments: DataFrame) -> DataFrame:
    """Segment edits: name of 3..50 characters, a valid colour, a name no other segment has."""
    color = F.col("color")
    rules = [
        ("name", length_outside(F.col("segment_name"), 3, 50)),
        ("color", color.isNull() | ~color.rlike(COLOR_PATTERN)),
    ]
    return upserts(changes, segments, "segment_id", rules, [("segment_name", lambda c: c.isNotNull())])


def user_upserts(changes: DataFrame, users: DataFrame) -> DataFrame:
    """User edits: username of 4..25 characters, a well-formed e-mail, a known role,
    and a username and e-mail no other user has."""
    email, role = F.col("email"), F.col("role")
    rules = [
        ("username", length_outside(F.col("username"), 4, 25)),
        ("email", is_empty(email) | ~well_formed_email(email)),
        ("role", role.isNull() | ~role.isin(*USER_ROLES)),
    ]
    unique = [("username", lambda c: c.isNotNull()), ("email", lambda c: c.isNotNull() & (c != ""))]
    return upserts(changes, users, "user_id", rules, unique)


def apply_upserts(table: DataFrame, decided: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """The table with applied changes merged in (changed fields replaced, new rows added)."""
    applied = decided.where(F.col("outcome") == "applied").select(key, *fields)
    kept = table.join(applied.select(key), key, "left_anti")
    updated = (table.join(applied, key, "left_semi").drop(*fields)
               .join(applied, key))
    new = (applied.join(table.select(key), key, "left_anti"))
    for column in table.columns:
        if column not in new.columns:
            new = new.withColumn(column, F.lit(None).cast(table.schema[column].dataType))
    return kept.unionByName(updated.select(*table.columns)).unionByName(new.select(*table.columns))


def purge_outcomes(changes: DataFrame, table: DataFrame, key: str, referrers: DataFrame) -> DataFrame:
    """Deletes with outcome 'unknown', 'refused' (still referred to) or 'deleted'."""
    deletes = changes.where(F.col("op") == "delete").select("change_id", key)
    known = table.select(key, F.lit(True).alias("_known"))
    used = referrers.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_used", F.lit(True))
    return (deletes.join(known, key, "left").join(used, key, "left")
            .select("change_id", key,
                    F.when(F.col(key).isNull() | F.col("_known").isNull(), F.lit("unknown"))
                    .when(F.col("_used"), F.lit("refused"))
                    .otherwise(F.lit("deleted")).alias("outcome")))


def purge_customers(changes: DataFrame, customers: DataFrame, tx: DataFrame,
                    memberships: DataFrame) -> dict[str, DataFrame]:
    """Customer deletions: outcomes, and the customer and membership tables after them."""
    outcomes = materialize(purge_outcomes(changes, customers, "customer_id", tx), "customer_purges")
    gone = outcomes.where(F.col("outcome") == "deleted").select("customer_id").distinct()
    removed = (memberships.join(gone, "customer_id", "left_semi")
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_removed")))
    result = (outcomes.join(removed, "customer_id", "left")
              .select("change_id", "customer_id", "outcome",
                      F.when(F.col("outcome") == "deleted", F.coalesce("_removed", F.lit(0)))
                      .otherwise(F.lit(0)).cast("bigint").alias("memberships_removed")))
    return {"outcomes": result,
            "customers": customers.join(gone, "customer_id", "left_anti"),
            "segment_memberships": memberships.join(gone, "customer_id", "left_anti")}


def purge_products(changes: DataFrame, products: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """Product deletions: outcomes, and the product table after them."""
    outcomes = materialize(purge_outcomes(changes, products, "product_id", items), "product_purges")
    gone = outcomes.where(F.col("outcome") == "deleted").select("product_id").distinct()
    return {"outcomes": outcomes, "products": products.join(gone, "product_id", "left_anti")}


def purge_segments(changes: DataFrame, segments: DataFrame, memberships: DataFrame,
                   promotions: DataFrame) -> dict[str, DataFrame]:
    """Segment deletions: refused while the segment has members; a deleted
    segment takes its promotions with it."""
    outcomes = materialize(purge_outcomes(changes, segments, "segment_id", memberships), "segment_purges")
    gone = outcomes.where(F.col("outcome") == "deleted").select("segment_id").distinct()
    return {"outcomes": outcomes,
            "customer_segments": segments.join(gone, "segment_id", "left_anti"),
            "promotions": promotions.join(gone, "segment_id", "left_anti")}


def promotion_changes(edits: DataFrame, promotions: DataFrame, segments: DataFrame) -> dict[str, DataFrame]:
    """Promotion edits in order, at most one promotion per segment: outcomes, and the table after them.

    Where a segment has two promotions from before, they stay until edited or deleted.
    """
    fields = ["segment_id", "promotion_type", "promotion_value", "description"]
    kind, value, upsert = F.col("promotion_type"), F.col("promotion_value"), F.col("op") == "upsert"
    known = segments.select("segment_id", F.lit(True).alias("known_segment")).distinct()
    rules = [
        ("unknown_segment", upsert & F.col("known_segment").isNull()),
        ("type", upsert & (kind.isNull() | ~kind.isin(*PROMOTION_TYPES))),
        ("value", upsert & (value.isNull() | (value < 0) | (kind.eqNullSafe("percentage_discount") & (value > 100)))),
    ]
    decided = apply_in_order(edits.join(known, "segment_id", "left"), promotions, "promotion_id", fields,
                             {"segment_id": "segment_taken"}, rules, "unknown_promotion")
    return {"outcomes": decided.select("change_id", "promotion_id", "outcome", "reasons"),
            "promotions": after_edits(promotions, decided, "promotion_id", fields)}


def segment_changes(edits: DataFrame, segments: DataFrame, memberships: DataFrame,
                    promotions: DataFrame) -> dict[str, DataFrame]:
    """Segment edits in order: outcomes, and the segment and promotion tables after them.

    Names stay unique, segments with members stay, no segment is added, and a
    deleted segment takes its promotions along.
    """
    fields = ["segment_name", "description", "color"]
    name, color, upsert = F.col("segment_name"), F.col("color"), F.col("op") == "upsert"
    members = memberships.select("segment_id", F.lit(True).alias("members")).distinct()
    rules = [
        ("name", upsert & (is_white(name) | length_outside(name, 3, 50))),
        ("color", upsert & (color.isNull() | ~color.rlike(COLOR_PATTERN))),
        ("has_members", ~upsert & F.col("members").isNotNull()),
    ]
    decided = apply_in_order(edits.join(members, "segment_id", "left"), segments, "segment_id", fields,
                             {"segment_name": "name_taken"}, rules, "unknown_segment", adds_rows=False)
    # A deleted segment never returns, so it is deleted once.
    gone = decided.where("op = 'delete' and outcome = 'applied'").select("segment_id", "change_id")
    removed = promotions.join(gone, "segment_id").groupBy("change_id").agg(F.count(F.lit(1)).alias("promotions_removed"))
    return {"outcomes": decided.join(removed, "change_id", "left")
                               .select("change_id", "segment_id", "outcome", "reasons",
                                       F.coalesce("promotions_removed", F.lit(0)).cast("bigint").alias("promotions_removed")),
            "customer_segments": after_edits(segments, decided, "segment_id", fields),
            "promotions": promotions.join(gone, "segment_id", "left_anti").select(promotions.columns)}


def user_changes(edits: DataFrame, users: DataFrame, tx: DataFrame) -> dict[str, DataFrame]:
    """User edits in order: outcomes, and the user and sales tables after them.

    Usernames and e-mails stay unique. Sales of a deleted user stay, without a
    cashier, also if the user is added again later.
    """
    fields = ["username", "email", "role"]
    email, role, upsert = F.col("email"), F.col("role"), F.col("op") == "upsert"
    rules = [
        ("username", upsert & (is_white(F.col("username")) | length_outside(F.col("username"), 4, 25))),
        ("email", upsert & (is_empty(email) | ~well_formed_email(email))),
        ("role", upsert & (role.isNull() | ~role.isin(*USER_ROLES))),
    ]
    decided = apply_in_order(edits, users, "user_id", fields, {"username": "username_taken", "email": "email_taken"},
                             rules, "unknown_user")
    # Only the first deletion finds sales that still name the user.
    gone = materialize(decided.where("op = 'delete' and outcome = 'applied'").groupBy("user_id")
                       .agg(F.min_by("change_id", "at").alias("change_id")), "deleted_users")
    cleared = tx.join(gone, "user_id").select("change_id", "transaction_id").distinct() \
        .groupBy("change_id").agg(F.count(F.lit(1)).alias("sales_cleared"))
    kept = tx.join(gone.select("user_id", F.lit(True).alias("gone")), "user_id", "left") \
        .withColumn("user_id", F.when(F.col("gone").isNull(), F.col("user_id"))).select(tx.columns)
    return {"outcomes": decided.join(cleared, "change_id", "left")
                               .select("change_id", "user_id", "outcome", "reasons",
                                       F.coalesce("sales_cleared", F.lit(0)).cast("bigint").alias("sales_cleared")),
            "app_users": after_edits(users, decided, "user_id", fields), "pos_transactions": kept}


def delete_transactions(tx: DataFrame, items: DataFrame, transaction_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove sales and, with them, their lines."""
    gone = transaction_ids.select("transaction_id").distinct()
    return {"pos_transactions": tx.join(gone, "transaction_id", "left_anti"),
            "transaction_items": items.join(gone, "transaction_id", "left_anti")}


def delete_users(users: DataFrame, tx: DataFrame, user_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove application users; their sales stay, with the cashier cleared."""
    gone = user_ids.select("user_id").distinct().withColumn("_gone", F.lit(True))
    cleared = (tx.join(gone, "user_id", "left")
               .withColumn("user_id", F.when(F.col("_gone"), F.lit(None).cast("bigint"))
                           .otherwise(F.col("user_id")))
               .select(*tx.columns))
    return {"app_users": users.join(gone.drop("_gone"), "user_id", "left_anti"), "pos_transactions": cleared}


PURGE_CUSTOMERS_SQL = """
SELECT d.change_id, d.customer_id,
       CASE WHEN d.customer_id IS NULL OR d.customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown'
            WHEN d.customer_id IN (SELECT customer_id FROM pos_transactions WHERE customer_id IS NOT NULL)
              THEN 'refused'
            ELSE 'deleted' END AS outcome,
       CASE WHEN d.customer_id IN (SELECT customer_id FROM customers)
             AND d.customer_id NOT IN (SELECT customer_id FROM pos_transactions WHERE customer_id IS NOT NULL)
            THEN (SELECT count(*) FROM segment_memberships m WHERE m.customer_id = d.customer_id)
            ELSE 0 END AS memberships_removed
FROM customer_changes d WHERE d.op = 'delete'
"""

PURGE_PRODUCTS_SQL = """
SELECT d.change_id, d.product_id,
       CASE WHEN d.product_id IS NULL OR d.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown'
            WHEN d.product_id IN (SELECT product_id FROM transaction_items) THEN 'refused'
            ELSE 'deleted' END AS outcome
FROM product_changes d WHERE d.op = 'delete'
"""

_EMAIL = r"'^[^@\s]+@[^@\s]+\.[^@\s]+$'"

UPSERT_CUSTOMERS_SQL = """
WITH u AS (SELECT * FROM customer_changes WHERE op = 'upsert'),
r AS (SELECT u.*, CASE WHEN customer_id IS NULL THEN 1 ELSE
        row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) END AS rn FROM u),
cons AS (SELECT * FROM r WHERE rn = 1),
chk AS (
  SELECT c.change_id, list_filter([
    CASE WHEN c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers)
         THEN 'unknown_customer' END,
    CASE WHEN c.name IS NULL OR trim(c.name, ' ') = '' OR length(c.name) > 100 THEN 'name' END,
    CASE WHEN c.phone IS NULL OR length(c.phone) < 9 OR length(c.phone) > 15 THEN 'phone' END,
    CASE WHEN c.email <> '' AND NOT regexp_matches(c.email, EMAIL) THEN 'email' END,
    CASE WHEN c.phone IS NOT NULL AND (
           EXISTS (SELECT 1 FROM customers x WHERE x.phone = c.phone
                   AND (c.customer_id IS NULL OR x.customer_id <> c.customer_id))
        OR EXISTS (SELECT 1 FROM cons y WHERE y.phone = c.phone
                   AND (y.changed_at < c.changed_at OR (y.changed_at = c.changed_at AND y.change_id < c.change_id))))
         THEN 'phone_taken' END,
    CASE WHEN c.email IS NOT NULL AND c.email <> '' AND (
           EXISTS (SELECT 1 FROM customers x WHERE x.email = c.email
                   AND (c.customer_id IS NULL OR x.customer_id <> c.customer_id))
        OR EXISTS (SELECT 1 FROM cons y WHERE y.email = c.email
                   AND (y.changed_at < c.changed_at OR (y.changed_at = c.changed_at AND y.change_id < c.change_id))))
         THEN 'email_taken' END
  ], lambda x: x IS NOT NULL) AS reasons FROM cons c),
o AS (
  SELECT u.change_id, u.customer_id,
         CASE WHEN chk.change_id IS NULL THEN 'superseded' WHEN len(chk.reasons) > 0 THEN 'rejected'
              ELSE 'applied' END AS outcome,
         coalesce(chk.reasons, []) AS reasons
  FROM u LEFT JOIN chk ON chk.change_id = u.change_id)
SELECT change_id,
       coalesce(customer_id, CASE WHEN outcome = 'applied' THEN (SELECT max(customer_id) FROM customers)
         + row_number() OVER (PARTITION BY customer_id IS NULL AND outcome = 'applied' ORDER BY change_id) END)
         AS customer_id,
       outcome, reasons
FROM o
""".replace("EMAIL", _EMAIL)

UPSERT_PRODUCTS_SQL = """
WITH u AS (SELECT * FROM product_changes WHERE op = 'upsert'),
r AS (SELECT u.*, CASE WHEN product_id IS NULL THEN 1 ELSE
        row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) END AS rn FROM u),
cons AS (SELECT * FROM r WHERE rn = 1),
chk AS (
  SELECT c.change_id, list_filter([
    CASE WHEN c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM products)
         THEN 'unknown_product' END,
    CASE WHEN c.sku IS NULL OR regexp_full_match(c.sku, '\\s*') OR length(c.sku) > 50 THEN 'sku' END,
    CASE WHEN c.name IS NULL OR regexp_full_match(c.name, '\\s*') OR length(c.name) > 100 THEN 'name' END,
    CASE WHEN c.price IS NULL OR c.price < 0 THEN 'price' END,
    CASE WHEN c.stock IS NULL OR c.stock < 0 THEN 'stock' END,
    CASE WHEN c.category IS NULL OR c.category NOT IN
      ('makanan', 'minuman', 'elektronik', 'pakaian', 'sembako', 'lainnya') THEN 'category' END,
    CASE WHEN c.unit IS NULL OR c.unit = '' THEN 'unit' END,
    CASE WHEN c.sku IS NOT NULL AND (
           EXISTS (SELECT 1 FROM products x WHERE x.sku = c.sku
                   AND (c.product_id IS NULL OR x.product_id <> c.product_id))
        OR EXISTS (SELECT 1 FROM cons y WHERE y.sku = c.sku
                   AND (y.changed_at < c.changed_at OR (y.changed_at = c.changed_at AND y.change_id < c.change_id))))
         THEN 'sku_taken' END
  ], lambda x: x IS NOT NULL) AS reasons FROM cons c),
o AS (
  SELECT u.change_id, u.product_id,
         CASE WHEN chk.change_id IS NULL THEN 'superseded' WHEN len(chk.reasons) > 0 THEN 'rejected'
              ELSE 'applied' END AS outcome,
         coalesce(chk.reasons, []) AS reasons
  FROM u LEFT JOIN chk ON chk.change_id = u.change_id)
SELECT change_id,
       coalesce(product_id, CASE WHEN outcome = 'applied' THEN (SELECT max(product_id) FROM products)
         + row_number() OVER (PARTITION BY product_id IS NULL AND outcome = 'applied' ORDER BY change_id) END)
         AS product_id,
       outcome, reasons
FROM o
"""
