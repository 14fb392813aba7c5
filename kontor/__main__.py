"""Run one job from the command line.

    python -m kontor daily_lake_run /data/raw --param run_date=2024-03-05
    spark-submit --py-files kontor.zip kontor/__main__.py monthly_revenue_by_channel /data/raw --out /data/reports/monthly

The job's result is written as Parquet to ``--out`` when given, otherwise its first rows are
shown. Jobs that write tables put them under the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _jobs() -> dict:
    from kontor.plans import jobs, run_jobs
    out = {}
    for module in (jobs, run_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    available = _jobs()
    parser = argparse.ArgumentParser(prog="kontor", description="Run a kontor job over a folder of raw tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--out", help="write the result as Parquet here")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"kontor-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
