"""Run one job from the command line and write its result as Parquet.

    python -m riverbed plans.health:patient_daily_average_batch /data/lake /data/reports/gold

The job is named as ``<module under riverbed>:<function>``; the function takes
``(spark, data_dir)`` and returns a DataFrame. The Spark session comes from
the environment (``spark-submit`` settings or the defaults).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m riverbed", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function, e.g. plans.retail:retail_city_sales_gold")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder to write the result to (Parquet)")
    parser.add_argument("--mode", default="errorifexists", help="write mode (default: errorifexists)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"riverbed.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"riverbed {args.job}").getOrCreate()
    job(spark, args.data_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
