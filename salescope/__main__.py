"""Run one job from the command line.

    python -m salescope JOB DATA_DIR [--out PATH] [--show N]
    python -m salescope --list

DATA_DIR holds the job's Parquet tables.  With --out the result is written as
Parquet to PATH; otherwise the first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from salescope.plans import cleaning, faults, forecast, mart, quality, regression, reporting, segmentation, streams

MODULES = (reporting, forecast, quality, cleaning, faults, segmentation, regression, streams, mart)
# Loaders shared by the jobs, not jobs themselves.
HELPERS = {"feed", "feed_sales", "rules", "messy_ledger", "run_feed_cleaning"}


def jobs() -> dict:
    """Every public job function ``(spark, data_dir) -> DataFrame`` of the plan modules."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in HELPERS:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(p.default is not p.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="salescope", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    spark = SparkSession.builder.appName(f"salescope-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
