"""Run one job from the command line and write (or show) its result.

    python -m reelscope JOB TABLES_DIR [--out PATH] [--format parquet|csv] [--param NAME=VALUE ...]

Without --out, the first rows are printed. Parameters are passed to the
job by keyword; integers are converted, other values stay text.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelscope import jobs


def available_jobs() -> dict:
    """Every public job in `reelscope.jobs`: functions taking (spark, tables_dir, ...)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    names = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m reelscope", description="Run a reelscope job.")
    parser.add_argument("job", choices=sorted(names), metavar="JOB", help="job name, e.g. top_rated_all_time")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--out", help="write the result to this path instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--param", action="append", default=[], help="job parameter NAME=VALUE (repeatable)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    params = {}
    for item in args.param:
        key, _, val = item.partition("=")
        params[key] = _value(val)

    from pyspark.sql import SparkSession

    from reelscope.sources.sinks import CSV_OPTIONS

    spark = SparkSession.builder.appName(f"reelscope-{args.job}").getOrCreate()
    result = names[args.job](spark, args.tables_dir, **params)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.options(**CSV_OPTIONS)
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
