"""Run one job from the command line.

    python -m nightlog sky.sky_grid s3a://archive/tables --output s3a://reports/grid
    python -m nightlog sky.period_slice /data/tables --set year=2006 --set week=12
    spark-submit --py-files nightlog.zip -m nightlog text.top_speakers /data/tables

The job is named ``<module>.<function>`` inside ``nightlog.plans`` and is
called with the session and the folder holding the archive tables. Without
``--output`` the first rows are shown; with it the result is written as
Parquet (replacing earlier output at that path). ``--set`` gives the job's own
parameters. Reports that jobs log, such as row counts, are printed.
"""

from __future__ import annotations

import argparse
import ast
import importlib
import logging
import sys

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit(f"job must be <module>.<function>, got {name!r}")
    job = getattr(importlib.import_module(f"nightlog.plans.{module}"), function, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {function!r} in nightlog.plans.{module}")
    return job


def parameter(text: str) -> tuple[str, object]:
    """``name=value`` as a pair; numbers, lists and None are read as such, all else as text."""
    name, separator, value = text.partition("=")
    if not separator or not name.isidentifier():
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="nightlog", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in nightlog.plans, e.g. sky.sky_grid")
    parser.add_argument("data_dir", help="folder holding the archive tables as Parquet datasets")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--set", type=parameter, action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("nightlog").setLevel(logging.INFO)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"nightlog {args.job}").getOrCreate()
    result = job(spark, args.data_dir, **dict(args.set))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
