"""Command line: run one job over a folder of tables and write its result.

    python -m enerlake list
    python -m enerlake run daily_totals --data /path/to/tables --out /path/to/result [--format parquet]

The Spark master and settings come from ``spark-submit`` or the
environment as usual; the session adds the settings the jobs are tuned for
(adaptive execution, skew-join splitting, UTC session time zone).
"""

from __future__ import annotations

import argparse
import sys

from enerlake.plans import jobs, stream_jobs
from enerlake.plans.file_jobs import upsert_readings
from enerlake.settings import build_session

JOBS = {
    name: fn
    for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
}
JOBS.update(
    {
        "upsert_readings": upsert_readings,
        "stream_upsert": stream_jobs.stream_upsert,
        "stream_daily_totals": stream_jobs.stream_daily_totals,
        "stream_power_alerts": stream_jobs.stream_power_alerts,
    }
)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="enerlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="output path")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    spark = build_session("enerlake-" + args.job)
    JOBS[args.job](spark, args.data).write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
