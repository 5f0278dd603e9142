"""Command line: run the checker against a warehouse folder.

    python -m tablewarden check-run --root /data/warehouse --store /shared/checks --environment prod
    python -m tablewarden resume    --root /data/warehouse --store /shared/checks --environment prod --at "2024-02-01 08:30:15"
    python -m tablewarden validate  --root /data/warehouse

``--store`` is a folder shared by the cluster that keeps the log as a
versioned table; on first use the log starts from the warehouse's
``check_status``.  ``--at`` defaults to now (UTC, whole seconds).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import functions as F

from tablewarden.operators.tables import TableStore
from tablewarden.plans.checks import execute_run, resume_run
from tablewarden.plans.common import read, register_checked_tables
from tablewarden.plans.registry import validate_rules
from tablewarden.session import build_session
from tablewarden.sources.links import warehouse_link
from tablewarden.sources.schemas import CHECK_STATUS, WIDTHS


def _log_store(spark, root: str, store_path: str) -> TableStore:
    store = TableStore(spark, store_path)
    if not store.exists("check_status"):
        store.adopt("check_status", warehouse_link(root).path("check_status"), CHECK_STATUS, WIDTHS["check_status"])
    return store


def _summary(rows) -> str:
    counts = {r.check_result: r["count"] for r in rows.groupBy("check_result").count().collect()}
    return ", ".join(f"{k}={counts[k]}" for k in sorted(counts, key=str))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablewarden", description="Table-driven data-quality checks on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("check-run", "resume"):
        p = sub.add_parser(name)
        p.add_argument("--root", required=True, help="warehouse folder holding the checked tables and the registry")
        p.add_argument("--store", required=True, help="shared folder keeping the log as a versioned table")
        p.add_argument("--environment", required=True)
        p.add_argument("--at", default=None, help="run time, 'YYYY-MM-DD HH:MM:SS' (default: now, UTC)")
    v = sub.add_parser("validate")
    v.add_argument("--root", required=True)
    parser.add_argument("--master", default=None, help="Spark master when not given by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "validate":
        tables = register_checked_tables(spark, args.root)
        bad = validate_rules(spark, read(spark, args.root, "check_rules"), tables).where(F.col("reason").isNotNull())
        rows = bad.orderBy("rule_id").collect()
        for r in rows:
            print(f"rule {r.rule_id}: {r.reason}")
        return 1 if rows else 0
    at = args.at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0).isoformat(sep=" ")
    store = _log_store(spark, args.root, args.store)
    if args.command == "check-run":
        rows = execute_run(spark, args.root, store, "check_status", args.environment, at)
    else:
        rows = resume_run(spark, args.root, store, "check_status", args.environment, at)
    print(f"{args.command} {args.environment} at {at}: {_summary(rows)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
