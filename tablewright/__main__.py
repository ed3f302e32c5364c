"""Run one job from the command line and write its result.

    python -m tablewright plans.sales.sales_by_region /data/shop --output /lake/region_totals

The job is named by its module under ``tablewright`` and its function, which takes
``(spark, base_dir)``. Without ``--output`` the first rows are printed instead.
"""

from __future__ import annotations

import argparse
import importlib

from tablewright.session import build_session


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit("name the job as <module>.<function>, e.g. plans.sales.sales_by_region")
    return getattr(importlib.import_module(f"tablewright.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tablewright", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function under tablewright, e.g. plans.sales.sales_by_region")
    parser.add_argument("base_dir", help="folder holding the raw tables as <table>.parquet")
    parser.add_argument("--output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--mode", default="error", choices=["append", "overwrite", "ignore", "error"])
    parser.add_argument("--master", help="Spark master; omit when submitted to a cluster")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = build_session(f"tablewright {args.job}", master=args.master)
    result = resolve(args.job)(spark, args.base_dir)
    if args.output:
        writer = result.write.mode(args.mode).format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
