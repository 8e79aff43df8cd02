"""Command-line runner.

    python -m tessera list
    python -m tessera run JOB INPUT_FOLDER OUTPUT_PATH [--format parquet|json|csv]
    python -m tessera csv-copy SOURCE_CSV TARGET_FOLDER [--column NAME]

``run`` reads the job's input tables from INPUT_FOLDER (``<name>.parquet``),
runs it on the active Spark configuration (``spark-submit`` options or
``SPARK_*`` settings) and writes the result to OUTPUT_PATH; it fails if the
path exists. ``csv-copy`` copies the rows of a header CSV whose column
(``column_name`` by default) is a number above zero into a new CSV folder.
"""

from __future__ import annotations

import argparse
import sys


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("input_folder")
    run.add_argument("output_path")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    copy = sub.add_parser("csv-copy", help="copy the positive rows of a header CSV")
    copy.add_argument("source")
    copy.add_argument("target")
    copy.add_argument("--column", default="column_name")
    args = parser.parse_args(argv)

    from tessera.plans.catalog import JOBS

    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    from pyspark.sql import SparkSession

    if args.command == "csv-copy":
        from tessera.plans.files import csv_positive_copy_job

        spark = SparkSession.builder.appName("tessera-csv-copy").config("spark.ui.enabled", "false").getOrCreate()
        csv_positive_copy_job(spark, args.source, args.target, args.column)
        spark.stop()
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = (SparkSession.builder.appName(f"tessera-{args.job}")
             .config("spark.ui.enabled", "false")
             .getOrCreate())
    result = JOBS[args.job](spark, args.input_folder)
    if args.format == "csv":
        from tessera.sources.csv import csv_sink
        csv_sink(result, args.output_path)
    else:
        result.write.mode("errorifexists").format(args.format).save(args.output_path)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
