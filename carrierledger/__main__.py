"""Run one job from the command line.

    python -m carrierledger ar_aging /data/billing --as-of 2024-12-31 --show 20
    python -m carrierledger fact_invoice_ar_line /data/billing --output /data/marts/lines

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
options and ``spark-defaults.conf`` apply. Without ``--output`` the first rows
are shown; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from carrierledger.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carrierledger", description="Run a billing and receivables job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--as-of", help="business date replacing 'today' (YYYY-MM-DD)")
    parser.add_argument("--target", help="folder of the tables that the job keeps up to date")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"carrierledger-{args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    kwargs = {name: value for name, value in (("as_of", args.as_of), ("target", args.target)) if value is not None}
    for name in kwargs:
        if name not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    result = job(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
