"""Run one job from the command line (e.g. under spark-submit).

    python -m hustings daily_avg_sentiment /data/tables --output /data/out/avg
    python -m hustings list

The job's result is written as Parquet to ``--output`` or shown on the
console with ``--show``. Jobs are looked up by name in ``hustings.plans``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hustings.plans import (archive_jobs, graph_jobs, live_jobs, page_jobs, post_analytics, store_jobs, store_reports,
                            stream_jobs, text_jobs)
from hustings.session import build_session

MODULES = (store_reports, post_analytics, archive_jobs, store_jobs, stream_jobs, page_jobs, graph_jobs, text_jobs,
           live_jobs)


def jobs() -> dict:
    """Public functions of the plan modules whose first parameters are (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__ or name == "line_stream":
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hustings", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result as Parquet into this new folder")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = build_session(args.master) if args.master else build_session()
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
