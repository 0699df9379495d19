"""Checkout jobs over the carts table, and the recording batch checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import checkout as ops
from ..session import materialize, new_run_dir
from ..sources.sinks import publish_snapshot, read_current
from ..sources.tables import Tables


def build_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart lines from till scans: net quantity per cart and product."""
    return ops.build_carts(Tables(spark, tables_dir).scans)


def validate_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each checkout request, valid or with the first reason it is refused."""
    t = Tables(spark, tables_dir)
    return ops.validate_carts(t.carts, t.customers, t.products)


def _valid_lines(t: Tables) -> DataFrame:
    return ops.valid_lines(t.carts, ops.validate_carts(t.carts, t.customers, t.products))


def price_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid carts priced at the catalogue price."""
    t = Tables(spark, tables_dir)
    return ops.price_carts(_valid_lines(t), t.products)


def best_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best single promotion each valid cart's customer is entitled to."""
    t = Tables(spark, tables_dir)
    return ops.best_discount(ops.price_carts(_valid_lines(t), t.products), t.carts,
                             t.segment_memberships, t.promotions)


def settle_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid carts with the discount capped at gross and the net amount."""
    return ops.settle_carts(best_discount(spark, tables_dir))


def admit_by_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which valid carts the stock admits, in arrival order."""
    t = Tables(spark, tables_dir)
    return ops.admit_by_stock(t.carts, _valid_lines(t), t.products)


def apply_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock per product after the admitted carts."""
    t = Tables(spark, tables_dir)
    lines = materialize(_valid_lines(t), "cart_lines")   # read for the admission and again for the sums
    return ops.apply_stock(t.products, lines, ops.admit_by_stock(t.carts, lines, t.products))


def checkout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settle all carts and record sales, sale lines, new stock and rejections.

    The four tables are published as one snapshot under ``out_dir``; the
    returned decisions are read back from it.
    """
    t = Tables(spark, tables_dir)
    done = ops.checkout(t.carts, t.customers, t.products, t.segment_memberships, t.promotions)
    out_dir = out_dir or new_run_dir(spark, "checkout")
    publish_snapshot(out_dir, {
        "decisions": done["decisions"],
        "pos_transactions": done["sales"],
        "transaction_items": done["items"],
        "product_stock": done["stock"],
        "rejected_carts": done["decisions"].where("status = 'rejected'").select("cart_id", "reason"),
    })
    return read_current(spark, out_dir, "decisions")


def checkout_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The till's first-promotion preview beside the settled best discount, per valid cart."""
    t = Tables(spark, tables_dir)
    return ops.preview_discount(ops.price_carts(_valid_lines(t), t.products), t.carts,
                                t.segment_memberships, t.promotions)
