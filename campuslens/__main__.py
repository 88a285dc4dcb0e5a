"""Command line: run the daily refresh, or print the result of any job.

    python -m campuslens refresh --data DIR [--warehouse DIR] [--master local[8]]
    python -m campuslens show JOB --data DIR [--limit 20]     (any job, e.g. exam_status)

``--data`` is a folder holding one ``<table>.parquet`` per table (``std_exam``, ``std_actv``,
``std_allinfo``, ``test_flink``, ``feed_log``). ``--warehouse`` is where the report tables are written;
by default ``campuslens.warehouse`` or the session's warehouse folder.
"""

from __future__ import annotations

import argparse

from campuslens.plans import delivery_log, feed, files, quality, refresh, reports, students
from campuslens.session import build_session
from campuslens.sources.workspace import WAREHOUSE_CONF
from campuslens.streaming import endless
from campuslens.streaming import feed as feed_streams
from campuslens.streaming import reports as report_streams

JOB_MODULES = (reports, students, feed, delivery_log, quality, files, refresh, report_streams, feed_streams, endless)


def available_jobs() -> dict:
    """Every ``<name>_job(spark, data_dir)`` of the job modules, by ``<name>``."""
    jobs = {}
    for module in JOB_MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="campuslens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="refresh std_scorebar, std_actvalarm and std_info in schedule order")
    jobs = available_jobs()
    show = sub.add_parser("show", help="print the result of a job")
    show.add_argument("report", choices=sorted(jobs))
    show.add_argument("--limit", type=int, default=20)
    for p in (run, show):
        p.add_argument("--data", required=True)
        p.add_argument("--warehouse")
        p.add_argument("--master")
    args = parser.parse_args(argv)
    extra = {WAREHOUSE_CONF: args.warehouse} if args.warehouse else None
    spark = build_session(args.master, extra=extra)
    if args.command == "refresh":
        refresh.daily_refresh_job(spark, args.data).show(truncate=False)
    else:
        jobs[args.report](spark, args.data).show(args.limit, truncate=False)


if __name__ == "__main__":
    main()
