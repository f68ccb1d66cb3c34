"""Run one report from the command line.

    python -m fieldsurvey <report> <data folder> [--out PATH] [--show N]
    python -m fieldsurvey --list

Under spark-submit the submitted session is used; otherwise a local one is
started. With ``--out`` the result is written as Parquet to a new path,
otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fieldsurvey.plans import reports
from fieldsurvey.session import local_session


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == reports.__name__
    )


def describe() -> str:
    """Each report name with the first line of its description."""
    lines = []
    for name in report_names():
        doc = (getattr(reports, name).__doc__ or "").strip().splitlines()
        lines.append(f"{name:40s} {doc[0] if doc else ''}")
    return "\n".join(lines)


def main(argv: list[str] | None = None) -> None:
    if argv is None:
        import sys

        argv = sys.argv[1:]
    if argv and argv[0] == "--list":
        print(describe())
        return
    parser = argparse.ArgumentParser(
        prog="fieldsurvey", description="Run one survey report (--list shows them all)."
    )
    parser.add_argument("report", choices=report_names())
    parser.add_argument("folder", help="folder holding <table>.parquet for each survey table")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or local_session()
    df = getattr(reports, args.report)(spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
