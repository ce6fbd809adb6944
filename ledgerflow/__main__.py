"""Run one job from the command line.

    python -m ledgerflow JOB DATA_DIR [--table NAME [--path PATH]] [--out PATH] [--format parquet|csv] [--show N]
    python -m ledgerflow --list

``DATA_DIR`` holds the input tables as ``<name>.parquet``. With ``--out`` the
job's result is written there (it must not exist yet); otherwise the first
``--show`` rows are printed. Load jobs add to the catalog table ``--table``, created
on first use at ``--path`` or in the warehouse. The same module runs under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerflow.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="ledgerflow", description="Run a ledgerflow job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--table", help="catalog table that a load job adds to")
    parser.add_argument("--path", help="where to create that table")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a known job name and a data folder (see --list)")
    target = {name: value for name in ("table", "path") if (value := getattr(args, name))}
    if target and ("table" not in target or "table" not in inspect.signature(JOBS[args.job]).parameters):
        parser.error("--table names the target of a load job; --path only goes with it")
    spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir, **target)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
