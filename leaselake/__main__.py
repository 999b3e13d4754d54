"""Command line for the layer jobs, for ``spark-submit`` or ``python -m``.

    python -m leaselake bronze  --lake ROOT
    python -m leaselake silver  --lake ROOT
    python -m leaselake gold    --lake ROOT [--all-reports]
    python -m leaselake report  --lake ROOT --name REPORT [--name REPORT ...]
    python -m leaselake extract --lake ROOT --jdbc-url URL [--jdbc-user U --jdbc-password P --jdbc-driver D]
    python -m leaselake load-csv --csv-dir DIR --jdbc-url URL [...]
    python -m leaselake refresh --csv-dir DIR --jdbc-url URL --lake ROOT [...]

The session comes from ``SparkSession.builder.getOrCreate()``, so the
cluster's own settings apply. Each stage prints its status rows; the process
exits with status 1 when a table failed (unless ``--keep-going``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from leaselake.context import RunContext
from leaselake.contracts import SOURCE_TABLES
from leaselake.plans import jobs
from leaselake.sources.jdbc import JdbcTarget
from leaselake.sources.lake import Lake


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leaselake", description="Run a layer job of the rental lakehouse.")
    parser.add_argument("stage", choices=["bronze", "silver", "gold", "report", "extract", "load-csv", "refresh"])
    parser.add_argument("--lake", help="root folder of the lake (landing, bronze, silver, gold, audit)")
    parser.add_argument("--format", default="parquet", help="table format of the lake")
    parser.add_argument("--csv-dir", help="folder with one CSV file or folder per source table")
    parser.add_argument("--csv-null", default=None, help="text that stands for NULL in the CSV files")
    parser.add_argument("--csv-single-line", action="store_true", help="no CSV value spans lines, so large files are split")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password")
    parser.add_argument("--jdbc-driver")
    parser.add_argument("--run-ts", help="run timestamp, UTC, ISO format (default: now)")
    parser.add_argument("--ascii-only", action="store_true", help="bronze text keeps ASCII characters only")
    parser.add_argument("--parallelism", type=int, default=jobs.DEFAULT_PARALLELISM)
    parser.add_argument("--keep-going", action="store_true", help="exit 0 even when a table failed")
    parser.add_argument("--all-reports", action="store_true", help="gold also writes every optional report")
    parser.add_argument("--name", action="append", default=[], choices=jobs.ALL_REPORTS, help="report to write")
    return parser


def _target(args: argparse.Namespace) -> JdbcTarget:
    if not args.jdbc_url:
        raise SystemExit("--jdbc-url is required for this stage")
    props = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password), ("driver", args.jdbc_driver)) if v}
    return JdbcTarget(args.jdbc_url, props)


def _need(value: str | None, flag: str) -> str:
    if not value:
        raise SystemExit(f"{flag} is required for this stage")
    return value


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"leaselake-{args.stage}").getOrCreate()
    ctx = RunContext(dt.datetime.fromisoformat(args.run_ts)) if args.run_ts else RunContext()
    raise_on_failure = not args.keep_going
    try:
        if args.stage in ("load-csv", "refresh"):
            csv_dir = _need(args.csv_dir, "--csv-dir").rstrip("/")
            paths = {t.name: f"{csv_dir}/{t.name}" for t in SOURCE_TABLES}
        if args.stage == "load-csv":
            status = jobs.load_csv_to_database(spark, paths, _target(args), null_value=args.csv_null, multi_line=not args.csv_single_line)
        else:
            lake = Lake(spark, _need(args.lake, "--lake"), args.format)
            if args.stage == "bronze":
                status = jobs.bronze_layer(lake, ctx, ascii_only=args.ascii_only, raise_on_failure=raise_on_failure, parallelism=args.parallelism)
            elif args.stage == "silver":
                status = jobs.silver_layer(lake, ctx, raise_on_failure=raise_on_failure, parallelism=args.parallelism)
            elif args.stage == "gold":
                extra = jobs.ALL_REPORTS if args.all_reports else ()
                status = jobs.gold_layer(
                    lake, ctx, raise_on_failure=raise_on_failure, parallelism=args.parallelism, extra_reports=extra
                )
            elif args.stage == "report":
                if not args.name:
                    raise SystemExit("--name is required for this stage")
                status = jobs.write_reports(lake, args.name, ctx, raise_on_failure, args.parallelism)
            elif args.stage == "extract":
                status = jobs.extract_to_landing(spark, _target(args), lake, raise_on_failure=raise_on_failure)
            else:
                status = jobs.end_to_end_refresh(spark, paths, _target(args), lake, ctx, args.csv_null, not args.csv_single_line)
    except jobs.LayerJobError as err:
        for o in err.outcomes:
            print(f"{o.table_name}\t{o.status}\t{o.rows_out}\t{o.error or ''}")
        return 1
    for row in status.collect():
        print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
