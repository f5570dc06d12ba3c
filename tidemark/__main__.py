"""Run one job from the command line and write its result as Parquet.

    python -m tidemark <module>.<job> <data folder> [<output folder>] [--as-of <date>]

``<module>.<job>`` names a job in ``tidemark.plans`` or ``tidemark.streaming``,
for example ``churn.at_risk_customers`` or ``forecast.revenue_forecast``. The
session comes from the environment (``spark-submit`` settings or local mode).
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import sys

from tidemark.session import build_session

PACKAGES = ("tidemark.plans", "tidemark.streaming")


def resolve(name: str):
    """The job function for ``module.job``, looked up in the plans and streaming packages."""
    module_name, _, job = name.rpartition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, job):
            return getattr(module, job)
    raise SystemExit(f"no job named {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.job, e.g. churn.at_risk_customers")
    parser.add_argument("data", help="folder holding the raw Parquet tables")
    parser.add_argument("output", nargs="?", help="folder for the result (Parquet); shown when absent")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="scoring date, for jobs that take one (YYYY-MM-DD)")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    options = {"as_of": args.as_of} if args.as_of else {}
    result = resolve(args.job)(spark, args.data, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
