"""Command line: run one job over a folder of raw tables.

    python -m larder fct_revenue /data/shop --show 20
    python -m larder check_suite /data/shop            # exit status 1 if a check fails
    python -m larder publish_layers /data/shop --environment prod --layers marts
    python -m larder monthly_kpis /data/shop --output /data/out/monthly_kpis

``--master`` picks the Spark master (default: the one of the environment).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from larder import jobs
from larder.operators.quality import DataQualityError, gate
from larder.plans.build import LAYERS
from larder.plans.publish import publish_layers
from larder.session import RECOMMENDED_CONF


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("larder")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m larder", description="Run a larder job.")
    parser.add_argument("job", help="job name, such as fct_revenue or check_suite")
    parser.add_argument("source_dir", help="folder holding the raw <table>.parquet files")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", default=None, help="write the result as Parquet to this folder")
    parser.add_argument("--environment", default="dev", help="publish_layers: target environment")
    parser.add_argument("--layers", default=",".join(LAYERS), help="publish_layers: comma-separated layers")
    args = parser.parse_args(argv)

    spark = _session(args.master)
    status = 0
    if args.job == "publish_layers":
        layers = tuple(layer.strip() for layer in args.layers.split(",") if layer.strip())
        published = publish_layers(spark, args.source_dir, environment=args.environment, layers=layers)
        result = published.relations
        if not published.passed:
            published.report.where("status = 'fail'").show(100, truncate=False)
            status = 1
    else:
        job = getattr(jobs, args.job, None)
        if job is None or args.job.startswith("_"):
            parser.error(f"unknown job {args.job}")
        result = job(spark, args.source_dir)
        if args.job == "check_suite":
            try:
                gate(result)
            except DataQualityError as failure:
                print(failure, file=sys.stderr)
                status = 1
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return status


if __name__ == "__main__":
    sys.exit(main())
