"""Run one job from the command line.

    python -m lakeworks JOB TABLES_DIR [--out PATH] [--format parquet|csv|json] [--show N]

TABLES_DIR holds the raw tables, one Parquet file (or folder) per table.  The
result is written to PATH (a new folder) or, without ``--out``, its first rows
are printed.  ``python -m lakeworks --list`` prints the job names.  Two jobs take
other inputs: ``browser_by_sex`` also needs ``--users`` (a tab-separated visitor
register folder), and ``zone_views_watermarked`` reads TABLES_DIR as a folder
of view-record files replayed in file order.
"""

from __future__ import annotations

import argparse
import sys

from lakeworks.jobs import JOBS
from lakeworks.plans import weblogs
from lakeworks.session import build_session
from lakeworks.streaming import views as view_streams

# Jobs whose inputs are not just the raw tables.
STAGED_JOBS = {
    "browser_by_sex": lambda spark, tables_dir, args: weblogs.browser_by_sex(
        spark, weblogs.load_log_table(spark, tables_dir), args.users),
    "zone_views_watermarked": lambda spark, folder, args: view_streams.zone_views_watermarked(spark, folder),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakeworks", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--users", help="tab-separated visitor register folder (browser_by_sex)")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = {**JOBS, **STAGED_JOBS}
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR (see --list)")
    if args.job == "browser_by_sex" and not args.users:
        parser.error("browser_by_sex needs --users")
    spark = build_session(args.master or "local[*]")
    if args.job in STAGED_JOBS:
        result = STAGED_JOBS[args.job](spark, args.tables_dir, args)
    else:
        result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
