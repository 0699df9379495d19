"""Declared schemas of the shop's tables and a reader that enforces them.

Every table is Parquet, one folder or file per table, read with its declared
schema (no inference), so that a column of the wrong type fails at the scan
instead of deep inside a job. Money is DECIMAL, times are naive
TIMESTAMP_NTZ in shop-local time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists

SCHEMAS: dict[str, str] = {
    "customers": (
        "customer_id BIGINT, name STRING, phone STRING, email STRING, "
        "address STRING, created_at TIMESTAMP_NTZ"),
    "products": (
        "product_id BIGINT, sku STRING, name STRING, description STRING, "
        "price DECIMAL(12,2), stock INT, category STRING, unit STRING"),
    "app_users": "user_id BIGINT, username STRING, email STRING, role STRING",
    "customer_segments": (
        "segment_id BIGINT, segment_name STRING, description STRING, color STRING, "
        "created_at TIMESTAMP_NTZ"),
    "promotions": (
        "promotion_id BIGINT, segment_id BIGINT, promotion_type STRING, "
        "promotion_value DECIMAL(10,2), description STRING"),
    "segment_memberships": "customer_id BIGINT, segment_id BIGINT, assigned_at TIMESTAMP_NTZ",
    "pos_transactions": (
        "transaction_id BIGINT, customer_id BIGINT, user_id BIGINT, "
        "total_amount DECIMAL(12,2), discount_amount DECIMAL(12,2), "
        "payment_method STRING, notes STRING, created_at TIMESTAMP_NTZ"),
    "transaction_items": (
        "item_id BIGINT, transaction_id BIGINT, product_id BIGINT, quantity INT, "
        "price DECIMAL(12,2)"),
    "carts": (
        "cart_id BIGINT, created_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, user_id BIGINT, "
        "customer_id BIGINT, items ARRAY<STRUCT<product_id: BIGINT, quantity: INT>>, "
        "payment_method STRING, notes STRING"),
    "scans": (
        "cart_id BIGINT, scan_seq INT, scanned_at TIMESTAMP_NTZ, user_id BIGINT, "
        "product_id BIGINT, quantity_change INT"),
    "customer_changes": (
        "change_id BIGINT, changed_at TIMESTAMP_NTZ, op STRING, customer_id BIGINT, "
        "name STRING, phone STRING, email STRING, address STRING"),
    "product_changes": (
        "change_id BIGINT, changed_at TIMESTAMP_NTZ, op STRING, product_id BIGINT, "
        "sku STRING, name STRING, description STRING, price DECIMAL(12,2), stock INT, "
        "category STRING, unit STRING"),
    "promotion_edits": (
        "change_id BIGINT, changed_at TIMESTAMP_NTZ, op STRING, promotion_id BIGINT, "
        "segment_id BIGINT, promotion_type STRING, promotion_value DECIMAL(10,2), description STRING"),
    "segment_edits": (
        "change_id BIGINT, changed_at TIMESTAMP_NTZ, op STRING, segment_id BIGINT, "
        "segment_name STRING, description STRING, color STRING"),
    "user_edits": (
        "change_id BIGINT, changed_at TIMESTAMP_NTZ, op STRING, user_id BIGINT, "
        "username STRING, email STRING, role STRING"),
}


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` or ``name/``."""
    single = os.path.join(root, f"{name}.parquet")
    return single if path_exists(spark, single) else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).pos_transactions`` scans on use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_table_jdbc(spark: SparkSession, url: str, name: str, key: str, partitions: int,
                    properties: dict | None = None) -> DataFrame:
    """Scan one table from a relational database, split on its integer key.

    The key range is read first (one row), then ``partitions`` tasks read
    key ranges in parallel; columns are cast to the declared schema.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b",
                             properties=props).first()
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds and bounds["lo"] is not None else (0, 0)
    raw = spark.read.jdbc(url, name, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                          numPartitions=partitions, properties=props)
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
