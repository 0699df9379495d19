"""Exports: the shop's reports as files, and the till's customer lookup as JSON."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import segments
from ..session import materialize, new_run_dir
from ..sources.sinks import export_report
from ..sources.tables import Tables
from . import reports

FORMATS = ("csv", "json")


def export_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each report in each format; one row per (report, format) with rows written."""
    out_dir = out_dir or new_run_dir(spark, "export_reports")
    frames = {
        "turnover": reports.turnover_report(spark, tables_dir),
        "ledger": reports.formatted_ledger(spark, tables_dir),
        "segments": reports.segment_profile(spark, tables_dir),
    }
    rows = []
    for name, df in frames.items():
        for fmt in FORMATS:
            rows.append((name, fmt, export_report(df, os.path.join(out_dir, name, fmt), fmt)))
    return spark.createDataFrame(rows, "report string, format string, rows bigint")


def till_offers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the till's customer lookup: one JSON object per customer with segments and promotions."""
    t = Tables(spark, tables_dir)
    offers = materialize(segments.till_offers(t.customers, t.segment_memberships, t.customer_segments, t.promotions),
                         "till_offers")
    out_dir = out_dir or new_run_dir(spark, "till_offers")
    offers.write.mode("overwrite").json(os.path.join(out_dir, "till_offers"), ignoreNullFields=False)
    return offers
