"""Command line: run the report job.

    spark-submit --py-files cartlens.zip cartlens/__main__.py MODE OUTPUT --csv ROOT
    python -m cartlens MODE OUTPUT --feed-lines PATH

MODE is 1 to 5 for one report or ``all``.  Inputs are either five CSV
files or folders ``ROOT/<table>.csv`` (departments, aisles, products,
orders, order_products, each with a header line) or a Parquet table of
delivered feed lines.  Exports go to OUTPUT/<report folder>; the
(report, rows) summary is printed.  An unknown mode fails before anything
is written.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cartlens.plans import jobs
from cartlens.session import tune
from cartlens.sources.csv_files import load_csv_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartlens", description="Compute and export the basket reports.")
    parser.add_argument("mode", help="1 to 5, or all")
    parser.add_argument("output", help="folder that receives one export folder per report")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help="folder holding <table>.csv for the five tables")
    source.add_argument("--feed-lines", help="Parquet table of delivered feed lines")
    parser.add_argument("--no-header", action="store_true", help="CSV files have no header line")
    args = parser.parse_args(argv)

    names = jobs.select_reports(args.mode)
    spark = tune(SparkSession.builder.appName("cartlens-reports").getOrCreate())
    if args.csv:
        summary = jobs.export_reports(load_csv_tables(spark, args.csv, header=not args.no_header), args.output, names)
    else:
        summary = jobs.run_reports_from_feeds(spark.read.parquet(args.feed_lines), args.output, args.mode)
    for row in summary.collect():
        print(f"{row['report']}\t{row['row_count']}")


if __name__ == "__main__":
    main()
