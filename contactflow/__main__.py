"""Command line: run the refresh job.

    python -m contactflow refresh --tables hdfs:///exports/contact_db \\
        --target hdfs:///published/contact_list

or, on a cluster, spark-submit --py-files contactflow.zip contactflow/__main__.py
with the same arguments.

Exits with status 1 when the job fails; the previous snapshot then stays
published.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from contactflow.plans.refresh import refresh_snapshot
from contactflow.rules import DEFAULT_RULES
from contactflow.session import build_session
from contactflow.sources.tables import load_catalog_tables, load_tables

log = logging.getLogger("contactflow")


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="contactflow")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="build, format and publish the contact list")
    source = refresh.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding <name>.parquet for the eight inputs")
    source.add_argument("--database", help="catalog database holding the eight input tables")
    refresh.add_argument("--target", required=True, help="snapshot folder to publish into")
    refresh.add_argument("--as-of", default="today",
                         help="reference date (YYYY-MM-DD); today if not given")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s [%(levelname)s] %(name)s - %(message)s")
    args = parse_args(sys.argv[1:] if argv is None else argv)
    as_of = None if args.as_of == "today" else dt.date.fromisoformat(args.as_of)
    spark = build_session("contactflow-refresh")
    try:
        tables = (load_tables(spark, args.tables) if args.tables
                  else load_catalog_tables(spark, args.database))
        result = refresh_snapshot(tables, args.target, DEFAULT_RULES, as_of)
        log.info("rows=%d published=%s columns=%s", result.rows_written, result.published,
                 ",".join(result.column_names))
        return 0
    except Exception:
        log.exception("refresh failed; the previous snapshot is still published")
        return 1


if __name__ == "__main__":
    sys.exit(main())
