"""Run one job from the command line or spark-submit.

    spark-submit -m stockwave inventory.current_stock /data/tables --out /data/out/current_stock
    python -m stockwave cascades.retweet_leaderboard /data/tables --show 20

The job is ``stockwave.plans.<module>.<name>_job``; its result is written as
Parquet to ``--out`` (which must not exist) or shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from stockwave.session import apply_recommended_conf


def resolve(job: str):
    module_name, _, name = job.partition(".")
    module = importlib.import_module(f"stockwave.plans.{module_name}")
    return getattr(module, f"{name}_job")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stockwave", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<name>, for example inventory.current_stock")
    parser.add_argument("data_dir", help="folder holding one Parquet file per table")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"stockwave {args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
