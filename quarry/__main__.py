"""Command-line entry points for scheduled and operational runs.

    python -m quarry ingest-tick --landing DIR --tables DIR [--remove-consumed]
    python -m quarry run-migration --tables DIR [--work DIR] [--user NAME] [--force]

``ingest-tick`` loads every landing not yet consumed (one run at a time, by a
lock in the tables folder).  ``run-migration`` builds the replica, validates
it and records the cutover; it exits with status 1 when validation fails and
is not forced.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    tick = sub.add_parser("ingest-tick", help="load new landings of the three market feeds")
    tick.add_argument("--landing", required=True)
    tick.add_argument("--tables", required=True)
    tick.add_argument("--remove-consumed", action="store_true")
    mig = sub.add_parser("run-migration", help="replicate, validate and record the cutover")
    mig.add_argument("--tables", required=True, help="folder holding order_log.parquet")
    mig.add_argument("--work", default=None)
    mig.add_argument("--user", default="migration")
    mig.add_argument("--force", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quarry-{args.command}").getOrCreate()
    if args.command == "ingest-tick":
        from quarry.plans.market import ingest_tick

        for row in ingest_tick(spark, args.landing, args.tables, remove_consumed=args.remove_consumed).collect():
            print(f"{row.table_name}: {row.row_count} rows, {row.rejected} rejected, {row.inserted} inserted")
        return 0
    from quarry.plans.migration import passed, run_migration

    validation = run_migration(spark, args.tables, user=args.user, force=args.force, work_dir=args.work)
    for row in validation.collect():
        print(f"{row.check}: {row.passed} ({row.detail})")
    return 0 if args.force or passed(validation) else 1


if __name__ == "__main__":
    sys.exit(main())
