"""Command line: list the reports and jobs, run a report to Parquet or CSV, run a job.

    python -m tidewater list
    python -m tidewater report commerce.analytics_summary --root RAW --out OUT [--csv]
    python -m tidewater job commerce_jobs.run_commerce_daily_health --root RAW --out OUT

Reports are the functions of ``tidewater.plans`` modules taking (spark, root); jobs are
their ``run_*`` functions taking (spark, root, out).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import tidewater.plans as plans_pkg


def _members(kind: str):
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"tidewater.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if kind == "report" and params == ["spark", "root"]:
                yield f"{info.name}.{name}", fn
            if kind == "job" and name.startswith("run_") and params[:3] == ["spark", "root", "out"]:
                yield f"{info.name}.{name}", fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    for kind in ("report", "job"):
        p = sub.add_parser(kind)
        p.add_argument("name")
        p.add_argument("--root", required=True, help="folder holding the raw <table>.parquet datasets")
        p.add_argument("--out", required=True)
        if kind == "report":
            p.add_argument("--csv", action="store_true", help="write CSV with a header instead of Parquet")
    args = parser.parse_args(argv)
    if args.command == "list":
        for kind in ("report", "job"):
            for name, fn in sorted(_members(kind)):
                doc = (inspect.getdoc(fn) or "").split("\n")[0]
                print(f"{kind:6} {name:50} {doc}")
        return 0
    found = dict(_members(args.command))
    if args.name not in found:
        print(f"unknown {args.command}: {args.name}", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from tidewater.session import configure

    spark = configure(SparkSession.builder.appName(f"tidewater {args.name}").getOrCreate())
    if args.command == "report":
        df = found[args.name](spark, args.root)
        writer = df.write.mode("overwrite")
        writer.option("header", True).csv(args.out) if args.csv else writer.parquet(args.out)
    else:
        found[args.name](spark, args.root, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
