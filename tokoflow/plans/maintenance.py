"""Maintenance jobs: apply change tables and publish the updated master data.

Each job writes the new tables (and a quarantine of refused changes with
their reasons) as one snapshot under ``out_dir`` or a new run folder, and
returns the per-change outcomes read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import customers as customer_ops
from ..operators import maintenance as ops
from ..operators import search_index as index
from ..session import materialize, new_run_dir
from ..sources.sinks import publish_snapshot, read_current
from ..sources.tables import Tables

CUSTOMER_FIELDS = ["name", "phone", "email", "address"]
SEARCH_TERMS = ("ri", "SARI", "0812", "08%99", "ÉDÉ", "_a_i", "@", "", "zzzz")
PRODUCT_FIELDS = ["sku", "name", "description", "price", "stock", "category", "unit"]


def upsert_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply customer edits; publish the customer table and a quarantine of refused edits."""
    t = Tables(spark, tables_dir)
    customers = t.customers
    decided = materialize(ops.customer_upserts(t.customer_changes, customers), "customer_upserts")
    out_dir = out_dir or new_run_dir(spark, "upsert_customers")
    publish_snapshot(out_dir, {
        "outcomes": decided.select("change_id", "customer_id", "outcome", "reasons"),
        "customers": ops.apply_upserts(customers, decided, "customer_id", CUSTOMER_FIELDS),
        "quarantine": decided.where(F.col("outcome") == "rejected")
                             .select("change_id", "changed_at", "customer_id", *CUSTOMER_FIELDS, "reasons"),
    })
    return read_current(spark, out_dir, "outcomes")


def upsert_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply catalogue edits; publish the product table and a quarantine of refused edits."""
    t = Tables(spark, tables_dir)
    products = t.products
    decided = materialize(ops.product_upserts(t.product_changes, products), "product_upserts")
    out_dir = out_dir or new_run_dir(spark, "upsert_products")
    publish_snapshot(out_dir, {
        "outcomes": decided.select("change_id", "product_id", "outcome", "reasons"),
        "products": ops.apply_upserts(products, decided, "product_id", PRODUCT_FIELDS),
        "quarantine": decided.where(F.col("outcome") == "rejected")
                             .select("change_id", "changed_at", "product_id", *PRODUCT_FIELDS, "reasons"),
    })
    return read_current(spark, out_dir, "outcomes")


def purge_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply customer deletions (refused while they have sales) with their memberships."""
    t = Tables(spark, tables_dir)
    done = ops.purge_customers(t.customer_changes, t.customers, t.pos_transactions, t.segment_memberships)
    out_dir = out_dir or new_run_dir(spark, "purge_customers")
    publish_snapshot(out_dir, done)
    return read_current(spark, out_dir, "outcomes")


def purge_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply product deletions (refused once a product was sold)."""
    t = Tables(spark, tables_dir)
    done = ops.purge_products(t.product_changes, t.products, t.transaction_items)
    out_dir = out_dir or new_run_dir(spark, "purge_products")
    publish_snapshot(out_dir, done)
    return read_current(spark, out_dir, "outcomes")


def _publish(spark: SparkSession, job: str, tables: dict[str, DataFrame], out_dir: str | None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, job)
    publish_snapshot(out_dir, tables)
    return read_current(spark, out_dir, "outcomes")


def promotion_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply promotion edits in order, with at most one promotion per segment; publish the promotions."""
    t = Tables(spark, tables_dir)
    return _publish(spark, "promotion_changes",
                    ops.promotion_changes(t.promotion_edits, t.promotions, t.customer_segments), out_dir)


def segment_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply segment edits and deletions in order; publish the segments and the promotions left."""
    t = Tables(spark, tables_dir)
    return _publish(spark, "segment_changes",
                    ops.segment_changes(t.segment_edits, t.customer_segments, t.segment_memberships, t.promotions), out_dir)


def user_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply user edits and deletions in order; publish the users and the sales, cleared of deleted cashiers."""
    t = Tables(spark, tables_dir)
    return _publish(spark, "user_changes", ops.user_changes(t.user_edits, t.app_users, t.pos_transactions), out_dir)


def merge_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge customers registered more than once; publish the customers, sales and memberships."""
    t = Tables(spark, tables_dir)
    return _publish(spark, "merge_customers",
                    customer_ops.merge_customers(t.customers, t.pos_transactions, t.segment_memberships), out_dir)


def search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None, terms=SEARCH_TERMS) -> DataFrame:
    """Index the customers, bring the index up to date with the edits and deletions, and answer ``terms`` from it."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "search_index")
    index.add_layer(out_dir, t.customers, t.customers)
    applied = materialize(ops.customer_upserts(t.customer_changes, t.customers).where("outcome = 'applied'"), "applied")
    deleted = materialize(ops.purge_outcomes(t.customer_changes, t.customers, "customer_id", t.pos_transactions)
                          .where("outcome = 'deleted'").select("customer_id"), "deleted")
    index.add_layer(out_dir, applied.join(deleted, "customer_id", "left_anti"),
                    applied.select("customer_id").unionByName(deleted))
    return index.search(spark, out_dir, list(terms))
