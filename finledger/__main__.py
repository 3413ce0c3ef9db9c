"""Command line: run one report job over a ledger folder.

    python -m finledger list
    python -m finledger revenue_vs_budget /data/ledger
    python -m finledger runway_status_by_entity /data/ledger --out /data/reports/runway --format parquet

Without ``--out`` the first rows are printed; with it the whole result is written (a new folder).
Use ``--master`` to run locally (``local[8]``); under ``spark-submit`` the cluster's settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from finledger import jobs
from finledger.streaming import jobs as streams


def available_jobs() -> dict:
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    registry = available_jobs()
    p = argparse.ArgumentParser(prog="finledger", description="Run a finledger report job.")
    p.add_argument("job", help="job name, or 'list'")
    p.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    p.add_argument("--out", help="write the result to this new folder")
    p.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    p.add_argument("--rows", type=int, default=50, help="rows to print when not writing")
    for bound in ("start", "end", "month"):
        p.add_argument(f"--{bound}", help=f"{bound} month of the report (yyyy-MM), where it has one")
    p.add_argument("--master", help="Spark master, e.g. local[8]")
    args = p.parse_args(argv)

    if args.job == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry or not args.data_dir:
        p.error("unknown job or missing data_dir; try 'python -m finledger list'")

    given = {k: v for k in ("start", "end", "month") if (v := getattr(args, k))}
    if unknown := given.keys() - inspect.signature(registry[args.job]).parameters.keys():
        p.error(f"{args.job} takes no {', '.join(sorted(unknown))}")

    builder = SparkSession.builder.appName(f"finledger-{args.job}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    job = registry[args.job]
    if args.out and "out_dir" in inspect.signature(job).parameters and args.format == "parquet":
        job(spark, args.data_dir, out_dir=args.out, **given)
        print(f"published {args.job} to {args.out}")
        return 0
    df = job(spark, args.data_dir, **given)
    if args.out:
        df.write.mode("errorifexists").format(args.format).option("header", True).save(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
