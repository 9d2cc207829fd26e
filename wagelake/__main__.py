"""Run the lake from the command line (also under spark-submit).

    python -m wagelake --landing /data/payroll/landing --lake /data/payroll/lake --mode full

With --format csv the landing folder holds departments.csv, employees.csv and
salaries.csv, or a folder of files for each; malformed lines are reported under
quarantine/malformed in the lake.

Modes: extract (bronze), transform (silver), report (silver and the summary
report), full (all jobs, silver reading bronze).  Prints one line per job
with its outcome and exits non-zero when a job failed.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from wagelake import DEFAULT_AS_OF
from wagelake.plans import jobs
from wagelake.session import build_session
from wagelake.sources import csv_landing, landing, sinks


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wagelake", description="Run the payroll lake.")
    parser.add_argument("--landing", required=True, help="folder of the delivered tables")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--single-line", action="store_true",
                        help="no CSV field holds a line break, so large files can be split")
    parser.add_argument("--lake", required=True, help="root folder of the bronze, silver and gold layers")
    parser.add_argument("--mode", default="full", choices=jobs.MODES)
    parser.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat(), help="judging date, yyyy-mm-dd")
    parser.add_argument("--on-invalid", default="stop", choices=("stop", "continue"))
    parser.add_argument("--resume", action="store_true",
                        help="go on where a stopped run on the same files and options ended (Parquet only)")
    args = parser.parse_args(argv)
    if args.resume and args.format != "parquet":
        parser.error("--resume needs --format parquet")

    spark = build_session("wagelake")
    if args.format == "csv":
        raw = csv_landing.read_all(spark, args.landing, sinks.layer_path(args.lake, "quarantine", "malformed"),
                                   multi_line=not args.single_line)
    else:
        raw = landing.read_all(spark, args.landing)
    outcome = jobs.lake_run(spark, raw, args.lake, args.mode, date.fromisoformat(args.as_of), args.on_invalid,
                            args.resume)
    rows = sorted(outcome.collect())
    for row in rows:
        print(f"{row['step']} {row['job']} {row['status']}")
    return 0 if all(r["status"] != "failed" for r in rows) else 1


if __name__ == "__main__":
    sys.exit(main())
