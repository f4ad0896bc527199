"""Run one growthkit job from the command line.

    python -m growthkit n_day_retention /data/growth --out /data/results/retention
    python -m growthkit --list

Without ``--out`` the result is shown on the console; with it the result is
written as a new Parquet folder (the folder must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from growthkit.plans import jobs, loaders, outbox, suites
from growthkit.session import build_session
from growthkit.streaming import events as streams


def available_jobs() -> dict:
    """Every job taking (spark, location), by name."""
    found = {}
    for module in (jobs, loaders, outbox, suites, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            streaming_source = module is streams and not name.startswith("streaming_")
            if (fn.__module__ == module.__name__ and not name.startswith("_") and returns_frame
                    and not streaming_source and list(sig.parameters)[:2] == ["spark", "location"]):
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m growthkit", description="Run one growthkit job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("location", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--root", help="folder for the tables of a job that writes some; later runs continue there")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, for a local run")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.location:
        parser.error(f"give a job name from --list and a location (got {args.job!r})")
    spark = build_session(f"growthkit-{args.job}", master=args.master)
    takes = [name for name in ("root", "target") if name in inspect.signature(found[args.job]).parameters]
    if args.root and not takes:
        parser.error(f"{args.job} writes no tables of its own, so it takes no --root")
    result = found[args.job](spark, args.location, **({takes[0]: args.root} if args.root else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
