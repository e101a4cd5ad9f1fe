"""Command line: run the daily jobs, a backfill, or one job and write its result.

    python -m segmenta run-day  --source DIR --store DIR --day 20240315
    python -m segmenta backfill --source DIR --store DIR --first 20240303 --last 20240321
    python -m segmenta job NAME --source DIR --output DIR [--day 20240315]
    python -m segmenta jobs

Run it where a Spark master is configured (for example through ``spark-submit``); the
session reads ``spark.checkpoint.dir`` from the cluster settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from segmenta.plans import jobs
from segmenta.plans.daily import DailyPipeline
from segmenta.session import build_session
from segmenta.sources.tables import SourceTables
from segmenta.sources.warehouse import Warehouse


def _job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="segmenta", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run-day", help="dictionary, members and profiles of one day")
    back = sub.add_parser("backfill", help="run every day of a range, resuming after a stop")
    one = sub.add_parser("job", help="run one job and write its result as Parquet")
    sub.add_parser("jobs", help="list the job names")
    for p in (run, back, one):
        p.add_argument("--source", required=True, help="folder of input tables")
        p.add_argument("--checkpoint-dir", help="shared checkpoint folder when the cluster sets none")
    for p in (run, back):
        p.add_argument("--store", required=True, help="folder of the output tables")
    run.add_argument("--day", required=True)
    back.add_argument("--first", required=True)
    back.add_argument("--last", required=True)
    one.add_argument("name", choices=_job_names())
    one.add_argument("--output", required=True, help="new folder for the result")
    one.add_argument("--day", help="run day, when the job takes one")
    args = parser.parse_args(argv)
    if args.command == "job" and args.day and "day" not in inspect.signature(getattr(jobs, args.name)).parameters:
        parser.error(f"{args.name} takes no --day")

    if args.command == "jobs":
        for name in _job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(checkpoint_dir=args.checkpoint_dir)
    if args.command in ("run-day", "backfill"):
        pipe = DailyPipeline(spark, SourceTables(spark, args.source), Warehouse(spark, args.store))
        if args.command == "run-day":
            pipe.run_day(args.day)
        else:
            pipe.backfill(args.first, args.last)
        return 0
    fn = getattr(jobs, args.name)
    kwargs = {"day": args.day} if args.day else {}
    fn(spark, args.source, **kwargs).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
