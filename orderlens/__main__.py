"""Command line: run one named job over a source folder and store its result.

    python -m orderlens monthly_revenue s3://bucket/exports/2018-10 \
        --out s3://bucket/results/monthly_revenue --format parquet

``--list`` prints the job names.  The session comes from ``spark-submit``
or the usual ``SparkSession.builder`` settings; jobs that checkpoint or
write need ``spark.checkpoint.dir`` pointing at shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from orderlens import runners
from orderlens.sources.files import write_csv


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(runners).items()
        if inspect.isfunction(fn)
        and fn.__module__ == runners.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderlens")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the raw sources")
    parser.add_argument("--out", help="where to store the result; omitted: print the first rows")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--destination", help="where a job that stores tables, files or a model puts them")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.source_dir:
        parser.error(f"give a job name and a source folder; jobs: {', '.join(job_names())}")
    job = getattr(runners, args.job)
    stores = "destination" in inspect.signature(job).parameters
    if args.destination and not stores:
        parser.error(f"{args.job} stores nothing by itself; use --out for its result")
    spark = SparkSession.builder.appName(f"orderlens-{args.job}").getOrCreate()
    result = job(spark, args.source_dir, **({"destination": args.destination} if stores else {}))
    if args.out is None:
        result.show(20, truncate=False)
    elif args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
