"""Run one job over a folder of landed tables from the command line.

    python -m feedstar service.query_facility_outages /data/landed --show 20
    python -m feedstar star.data_quality_report /data/landed --out /data/reports/quality

The job is ``<module>.<function>`` inside ``feedstar.plans``; every such
function takes (spark, folder) and returns a DataFrame.  The result is shown,
or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module or not name:
        raise SystemExit(f"job must be <module>.<function>, got {job!r}")
    fn = getattr(importlib.import_module(f"feedstar.plans.{module}"), name, None)
    if not callable(fn):
        raise SystemExit(f"no job {job!r} in feedstar.plans")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedstar", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> inside feedstar.plans")
    parser.add_argument("folder", help="folder holding the landed tables as <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    spark = SparkSession.builder.appName(f"feedstar {args.job}").getOrCreate()
    result = fn(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
