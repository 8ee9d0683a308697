"""Command line: run the sales feature job in batch or as a stream.

    python -m brewline batch --data DIR --out DIR [--month YYYY-MM] [--strict]
    python -m brewline stream --data DIR --landing DIR --out DIR --checkpoint DIR [--text]

``--data`` is the folder holding ``<table>.parquet`` for sales_log,
fx_rates, weather, currencies and locations.  The Spark session comes from
the environment (``spark-submit`` settings or a local session).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from brewline.plans.inputs import SalesInputs
from brewline.plans.sales_job import run_sales_feature_job
from brewline.streaming.sales_stream import start_sales_feature_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="brewline")
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch", help="run the feature job once over the whole log")
    batch.add_argument("--data", required=True)
    batch.add_argument("--out", required=True)
    batch.add_argument("--month")
    batch.add_argument("--strict", action="store_true")
    stream = sub.add_parser("stream", help="process till files as they land")
    stream.add_argument("--data", required=True)
    stream.add_argument("--landing", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--text", action="store_true", help="landing files are raw text")
    stream.add_argument("--continuous", action="store_true", help="keep polling for new files")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("brewline").getOrCreate()
    inputs = SalesInputs.in_folder(args.data)
    if args.command == "batch":
        run_sales_feature_job(spark, inputs, args.out, month=args.month, strict=args.strict)
    else:
        query = start_sales_feature_stream(
            spark,
            args.landing,
            inputs,
            args.out,
            args.checkpoint,
            file_format="text" if args.text else "parquet",
            available_now=not args.continuous,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
