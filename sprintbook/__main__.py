"""Run one job over a folder of tables and write its result.

    python -m sprintbook availability_report /data/capacity /data/out/availability
    python -m sprintbook --list

The result is written as Parquet (``--format csv`` or ``json`` for other formats). On a
cluster, launch it with spark-submit and set ``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse
import inspect

from sprintbook.jobs import capacity, catalog, files, intake, requests, streams

JOB_MODULES = (capacity, catalog, intake, requests, streams, files)


def available_jobs() -> dict:
    """Job functions taking ``(spark, root)`` as their first two parameters, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sprintbook", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name:32s} {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.root and args.out):
        parser.error("job, root and out are required")
    from sprintbook.session import build_session

    spark = build_session(app_name=f"sprintbook-{args.job}")
    result = jobs[args.job](spark, args.root)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    elif args.format == "json":
        writer.json(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
