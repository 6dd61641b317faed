"""Run one job over a folder of tables and store its result.

    python -m sidefx list
    python -m sidefx run build_effect_rates --tables /data/reports --out /data/out/rates
    python -m sidefx run serve_recommendations --tables /data/reports --out /data/out/answers --format json

Jobs are the public functions of the job modules in sidefx.plans; each takes
the session and the folder of tables. The result is written with the chosen
format and fails if the output exists.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sidefx.plans import analysis_jobs, ingest_jobs, rate_jobs, report_jobs, request_jobs, signal_jobs, stream_jobs

JOB_MODULES = (ingest_jobs, rate_jobs, request_jobs, report_jobs, signal_jobs, analysis_jobs, stream_jobs)


def available_jobs() -> dict:
    """Job name -> function, for every public (spark, base_dir) function of the job modules."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sidefx", description="Adverse drug event analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and store its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet for each table")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", default=None, help="Spark master; leave unset on a cluster")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m sidefx list'", file=sys.stderr)
        return 2
    from sidefx.session import make_session

    spark = make_session(args.master, app_name=f"sidefx-{args.job}")
    result = jobs[args.job](spark, args.tables)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        getattr(writer, args.format)(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
