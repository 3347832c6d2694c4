"""Command line: list the jobs, or run one over a folder of shop tables.

    python -m saltveil list
    python -m saltveil run top_pseudonyms_by_revenue /data/shop --show 5
    python -m saltveil run monthly_orders /data/shop --out /data/reports/monthly

``--out`` writes the result as a new Parquet table (an existing path is an
error, never overwritten); ``--show`` prints the first rows instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from saltveil.plans import analytics, audits, curated, jobs, privacy, quality

MODULES = (analytics, curated, quality, audits, privacy, jobs)


def available_jobs() -> dict:
    """Every job of the plans modules that takes (spark, folder of tables)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="saltveil")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a folder of tables")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--out", help="write the result as a new Parquet table here")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:34s} {summary}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from saltveil.session import build_session
    spark = build_session(f"saltveil-{args.job}", master=args.master)
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
        print(f"wrote {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
