"""Command-line entry points for scheduled runs.

    python -m quayside refresh --input DELIVERED --output PROCESSED [--lake LAKE] [--years ...]
    python -m quayside refresh-changed --input DELIVERED --output PROCESSED --manifest M
    python -m quayside warehouse-load --input DELIVERED --facts FACT_TABLE --location OUT
    python -m quayside report NAME --tables TABLES --output OUT

``--input`` is a folder of delivered files, or a Parquet table of delivered lines when it ends
in ``.parquet``. Warehouse connection settings come from the environment (see
``quayside.plans.warehouse``). On a cluster, submit ``quayside/__main__.py`` with the
package shipped through ``--py-files``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from quayside.session import build_session


def _lines(spark: SparkSession, source: str) -> DataFrame:
    if source.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(source)
    from quayside.sources.text_files import delivered_lines
    return delivered_lines(spark, source)


def _report_jobs() -> dict:
    from quayside.jobs import berthing_stats, cargo, intervals, quality, reports
    jobs = {}
    for module in (reports, cargo, berthing_stats, intervals, quality):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ \
                    and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master (default: as submitted)")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="rebuild every supplied year of both datasets")
    refresh.add_argument("--input", required=True)
    refresh.add_argument("--output", required=True)
    refresh.add_argument("--lake")
    refresh.add_argument("--years", type=int, nargs="*")

    changed = sub.add_parser("refresh-changed", help="rebuild only years whose files changed")
    changed.add_argument("--input", required=True)
    changed.add_argument("--output", required=True)
    changed.add_argument("--manifest", required=True)
    changed.add_argument("--lake")

    load = sub.add_parser("warehouse-load", help="validate and load the 2021 loader files")
    load.add_argument("--input", required=True)
    load.add_argument("--facts", required=True, help="current berthing fact table (Parquet)")
    load.add_argument("--location", required=True)

    report = sub.add_parser("report", help="run one report and store it as Parquet at a new "
                                           "location")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = build_session("quayside-" + args.command, master=args.master)

    if args.command == "refresh":
        from quayside.plans.refresh import full_refresh
        full_refresh(spark, _lines(spark, args.input), args.output, args.lake,
                     args.years).show(truncate=False)
    elif args.command == "refresh-changed":
        from quayside.plans.refresh import refresh_changed_years
        refresh_changed_years(spark, _lines(spark, args.input), args.output, args.manifest,
                              args.lake).show(truncate=False)
    elif args.command == "warehouse-load":
        from quayside.plans.warehouse import warehouse_load
        report_rows, _ = warehouse_load(spark, _lines(spark, args.input),
                                        spark.read.parquet(args.facts), args.location)
        report_rows.show(truncate=False)
    else:
        jobs = _report_jobs()
        if args.name not in jobs:
            parser.error(f"unknown report {args.name!r}; one of: {', '.join(sorted(jobs))}")
        # a new location per run: an existing output is never replaced
        jobs[args.name](spark, args.tables).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
