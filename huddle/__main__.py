"""Run one job from the command line.

    python -m huddle list
    python -m huddle JOB TABLES_FOLDER [--out PATH] [--show N] [--master local[8]]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to PATH (replacing it).
"""

from __future__ import annotations

import argparse
import sys

from huddle.jobs import catalogue


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="huddle", description="Run a huddle job over a folder of tables.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding plays.parquet, games.parquet, ...")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables:
        parser.error("give a known job name and a tables folder (see 'list')")
    if args.master:
        from huddle.session import local_session

        cores = args.master[len("local["):-1] if args.master.startswith("local[") else "8"
        spark = local_session(cores=int(cores) if cores.isdigit() else 8)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"huddle-{args.job}").getOrCreate()
    df = jobs[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
