"""Run one job from the command line.

    spark-submit --py-files reelhouse.zip reelhouse/__main__.py JOB SOURCE_DIR [--output PATH] [--show N]
    python -m reelhouse JOB SOURCE_DIR [--output PATH] [--show N]

The job's result is written as Parquet to ``--output`` when given, else the
first ``--show`` rows are printed. The session comes from the launcher's
configuration (master, ``spark.checkpoint.dir`` and the rest).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from reelhouse import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="reelhouse", description="Run a film-warehouse job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_dir", help="folder holding the raw tables")
    parser.add_argument("--output", help="write the result here as Parquet (replaced whole)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"reelhouse-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
