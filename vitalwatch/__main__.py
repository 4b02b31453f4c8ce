"""Run one job by name: ``python -m vitalwatch JOB TABLES [--output PATH] [--show N]``.

The result is written as Parquet to ``--output`` when given, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from vitalwatch.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vitalwatch", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"vitalwatch-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
