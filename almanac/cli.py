"""Run any job by name against a folder of tables.

    python -m almanac.cli list
    python -m almanac.cli run station_mean_temperature --data /data/weather --out /out/means
    python -m almanac.cli show top_words --data /data/books --rows 10
    python -m almanac.cli reports --data /data/weather --out /out/reports

``run`` commits the result as a new snapshot of the output table (see
``sinks.tables``); ``show`` prints the first rows. Every job is the
``<name>_at(spark, folder)`` function of its module.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from almanac.plans import books, charts, climate, datasets, labor, models, regions, sheets
from almanac.streaming import jobs as streams

MODULES = [climate, sheets, labor, books, datasets, charts, regions, models, streams]


def jobs() -> dict[str, Callable]:
    """Every ``<name>_at`` function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_at") and fn.__module__ == module.__name__:
                found[name[:-3]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="almanac")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and commit its result as a table snapshot")
    show = sub.add_parser("show", help="run a job and print its first rows")
    rep = sub.add_parser("reports", help="write all station reports from one current-readings table")
    rep.add_argument("--data", required=True)
    rep.add_argument("--out", required=True)
    for p in (run, show):
        p.add_argument("job")
        p.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="output table folder")
    run.add_argument("--partition-by", default="", help="comma-separated partition columns")
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "reports":
        from almanac.plans.reports import write_station_reports
        from almanac.session import build_session
        for name, n in write_station_reports(build_session(), args.data, args.out).items():
            print(f"{name}: snapshot {n}")
        return 0
    if args.command == "list":
        for name, fn in registry.items():
            print(name)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from almanac.session import build_session
    from almanac.sinks.tables import write_table

    spark = build_session()
    df = registry[args.job](spark, args.data)
    if args.command == "show":
        df.show(args.rows, truncate=False)
    else:
        parts = [c for c in args.partition_by.split(",") if c]
        n = write_table(df, args.out, parts)
        print(f"committed snapshot {n} of {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
