"""Command line: run the crash report on a cluster.

    spark-submit --py-files crashlens.zip crashlens/__main__.py report --input /data/crashes --output /reports/run1
    python -m crashlens report --input /data/extract --output /reports/run1 --csv-extract

`--input` is a folder of Parquet tables (`units.parquet`, ...) or, with
`--csv-extract`, a CSV extract delivery (`Units_use.csv`, ...). The session is
taken from the launcher's configuration, with the web UI off. Prints one line per analysis with the
number of rows written; any failure exits with a non-zero status.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from crashlens.plans.report import crash_report
from crashlens.sources.tables import load_extract, load_tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens", description="Road-crash analytics on Spark")
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="run the eight standard analyses and write their answers")
    report.add_argument("--input", required=True, help="folder holding the five crash tables")
    report.add_argument("--output", required=True, help="folder to write one sub-folder per analysis into")
    report.add_argument("--csv-extract", action="store_true", help="read a CSV extract delivery")
    report.add_argument(
        "--one-line-values",
        action="store_true",
        help="no value of the CSV extract has a line break, so large files can be split among tasks",
    )
    report.add_argument(
        "--reliable",
        action="store_true",
        help="checkpoint the shared inputs to spark.checkpoint.dir instead of caching them",
    )
    report.add_argument("--partitions", type=int, help="spread each table over this many tasks")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("crashlens-report").config("spark.ui.enabled", "false").getOrCreate()
    load = load_extract if args.csv_extract else load_tables
    tables = load(spark, args.input, partitions=args.partitions, multi_line=not args.one_line_values)
    for row in crash_report(tables, args.output, reliable=args.reliable).collect():
        print(f"{row.analysis}\t{row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
