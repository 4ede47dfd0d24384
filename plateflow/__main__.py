"""Run one job from the command line.

    python -m plateflow list
    python -m plateflow <job> <tables_dir> [--param name=value ...]
                        [--output DIR] [--show N] [--master URL]

The job's result is written as Parquet to ``--output`` when given, and its
first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .operators import books, demand, intake, lifecycle, listings, master_data, places, quality, reports, views, workload
from .plans import (intake_jobs, jobs, learning_jobs, lifecycle_jobs, master_jobs, pages, planning_jobs,
                    quality_jobs, source_jobs, stream_jobs)

MODULES = [jobs, intake_jobs, lifecycle_jobs, master_jobs, quality_jobs, source_jobs, stream_jobs, pages,
           learning_jobs, planning_jobs]


def available_jobs() -> dict:
    """Every public function of the job modules that takes (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


OPERATOR_MODULES = [reports, listings, views, intake, lifecycle, master_data, quality, places, demand, books, workload]


def describe(name: str, fn) -> str:
    """First line of the job's docstring, else of the operator it runs."""
    doc = fn.__doc__
    for module in OPERATOR_MODULES:
        if not doc and hasattr(module, name):
            doc = getattr(module, name).__doc__
    return (doc or "").strip().split("\n")[0]


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"none": None, "true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m plateflow")
    parser.add_argument("job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.job == "list":
        for name in sorted(registry):
            print(f"{name:32s} {describe(name, registry[name])}")
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    from .session import build_session
    spark = build_session(master=args.master, app_name=f"plateflow-{args.job}")
    params = dict(p.split("=", 1) for p in args.param)
    result = registry[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
