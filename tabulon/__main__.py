"""Runs one batch job over a folder of stored tables.

    python -m tabulon JOB ROOT [--out FOLDER] [--format parquet|csv] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the whole result is written as a new
folder. ``python -m tabulon --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from .jobs import batch_jobs
from .session import build_session
from .sources.csv import write_csv


def main(argv: list[str] | None = None) -> int:
    jobs = batch_jobs()
    parser = argparse.ArgumentParser(prog="tabulon", description="Run a tabulon batch job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("root", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"give a job ({', '.join(sorted(jobs))}) and a folder")
    spark = build_session(f"tabulon-{args.job}", args.master)
    result = jobs[args.job](spark, args.root)
    if args.out:
        if args.format == "csv":
            write_csv(result, args.out)
        else:
            result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
