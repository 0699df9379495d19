"""Sinks: snapshot tables published atomically by a pointer, report exports.

Parquet has no multi-table transaction. A snapshot writes every table of
one change into a new folder ``snapshots/<id>/<table>`` and publishes it
last by adding a numbered pointer to ``CURRENT``, of which the highest counts,
so a reader sees either the old or the new set of tables, never a mix. Rewriting a snapshot id
(after a retry) overwrites only that snapshot's own folders.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists


def snapshot_path(root: str, snapshot_id: str, name: str) -> str:
    """Folder of table ``name`` in snapshot ``snapshot_id`` under ``root``."""
    return os.path.join(root, "snapshots", snapshot_id, name)


def publish_snapshot(root: str, tables: dict[str, DataFrame], snapshot_id: str | None = None) -> str:
    """Write ``tables`` as one snapshot under ``root`` and make it current."""
    snapshot_id = snapshot_id or uuid.uuid4().hex[:16]
    spark = None
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(snapshot_path(root, snapshot_id, name))
        spark = df.sparkSession
    if spark is not None:
        last = _last_pointer(spark, root)
        number = last["number"] + 1 if last else 1
        spark.createDataFrame([(number, snapshot_id)], POINTER).coalesce(1) \
            .write.mode("append").json(os.path.join(root, "CURRENT"))
    return snapshot_id


POINTER = "number long, snapshot string"


def _last_pointer(spark: SparkSession, root: str) -> Row | None:
    path = os.path.join(root, "CURRENT")
    if not path_exists(spark, path):
        return None
    return spark.read.schema(POINTER).json(path).orderBy(F.desc("number")).first()


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Id of the published snapshot under ``root``, or None."""
    row = _last_pointer(spark, root)
    return row["snapshot"] if row else None


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the current snapshot under ``root``."""
    snapshot_id = current_snapshot(spark, root)
    if snapshot_id is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return spark.read.parquet(snapshot_path(root, snapshot_id, name))


# Spaces around a value are part of it, and quotes are doubled as in any
# spreadsheet.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def export_report(df: DataFrame, path: str, fmt: str) -> int:
    """Write ``df`` as CSV with a header or as JSON lines; return the rows read back."""
    spark = df.sparkSession
    if fmt == "csv":
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        back = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    elif fmt == "json":
        df.write.mode("overwrite").json(path)
        back = spark.read.json(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")
    return back.count()


def append_by_month(df: DataFrame, path: str, key: str, month: str = "sale_month") -> None:
    """Append rows whose ``key`` the month-partitioned table at ``path`` does not hold yet.

    Only the months present in ``df`` are read back for the check (partition
    pruning), so appending the same rows again adds nothing. Rows are dealt to
    writers by month, and busy months are split by size.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        months = [r[month] for r in df.select(month).distinct().collect()]   # one row per month
        held = spark.read.parquet(path).where(F.col(month).isin(months)).select(key)
        df = df.join(held, key, "left_anti")
    df.hint("rebalance", month).write.mode("append").partitionBy(month).parquet(path)


def write_sales(sales: DataFrame, lines: DataFrame, root: str) -> None:
    """Append sales and their lines to ``root``/pos_transactions and transaction_items by sale month.

    ``sales`` needs ``transaction_id`` and ``created_at``; ``lines`` needs
    ``item_id`` and ``transaction_id`` and takes the month of its sale.
    """
    dated = sales.withColumn("sale_month", F.trunc("created_at", "month"))
    months = dated.select("transaction_id", "sale_month")
    append_by_month(dated, os.path.join(root, "pos_transactions"), "transaction_id")
    append_by_month(lines.join(months, "transaction_id"), os.path.join(root, "transaction_items"), "item_id")


def replace_memberships(memberships: DataFrame, root: str, segments: DataFrame | None = None) -> str:
    """Publish a new membership table (and optionally segment table) as one snapshot."""
    tables = {"segment_memberships": memberships}
    if segments is not None:
        tables["customer_segments"] = segments
    return publish_snapshot(root, tables)
