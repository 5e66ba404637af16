"""Command line: run one job over a folder of registrar tables.

    python -m seatwise list
    python -m seatwise run utilization_by_hall --data /data/registrar [--out /data/out] [--show 20]
    python -m seatwise run publish_result_extracts --data /data/registrar --out /data/published [--replace]

``--out`` is the folder a publishing or loading job writes to; the 21 core
analyses write their ``key<TAB>value`` text under it; any other job writes
its result there as Parquet. ``--master`` sets the Spark master when the
command is not started by ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from seatwise import jobs
from seatwise.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not name.startswith("_") and name != "schedule"
    )


def summary(name: str) -> str:
    """First docstring line of the job, or of the analysis it runs."""
    from seatwise.plans import availability, courses, load, quality, reports, trends, utilization

    for owner in (jobs, availability, courses, load, quality, reports, trends, utilization):
        doc = inspect.getdoc(getattr(owner, name, None)) if hasattr(owner, name) else None
        if doc:
            return doc.split("\n")[0]
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="seatwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--data", required=True, help="folder holding the registrar tables")
    run.add_argument("--out", help="output folder")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="Spark master, e.g. local[*]")
    run.add_argument("--replace", action="store_true", help="replace an existing output folder")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            print(f"{name:36s} {summary(name)}")
        return 0

    spark = build_session(args.master)
    job = getattr(jobs, args.job)
    params = inspect.signature(job).parameters
    if "out_dir" in params and args.out:
        extra = {"replace": args.replace} if "replace" in params else {}
        result = job(spark, args.data, out_dir=args.out, **extra)
    else:
        result = job(spark, args.data)
        if args.out:
            result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
