"""Command line: list the jobs, or run one over a folder of tables.

    python -m tokoflow list
    python -m tokoflow run segment_profile /data/shop --output /data/out/profile --format parquet
    python -m tokoflow run top_customers /data/shop --show 5

Jobs that record results (checkout, segment_customers, upserts, ...) take
``--out-dir`` for their snapshot folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import checkout, exports, ingest, maintenance, refresh, reports, segmentation

MODULES = [reports, segmentation, checkout, maintenance, ingest, refresh, exports]


def jobs() -> dict:
    """Every public job of the plan modules: functions taking (spark, tables_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tokoflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output", help="write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--out-dir", help="snapshot folder of jobs that record results")
    run.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    from .session import SESSION_SETTINGS, build_session
    if args.master:
        spark = build_session(args.master)
    else:
        builder = SparkSession.builder.appName(f"tokoflow-{args.job}")
        for key, value in SESSION_SETTINGS.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    fn = available[args.job]
    kwargs = {"out_dir": args.out_dir} if args.out_dir and "out_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            getattr(writer, args.format)(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
