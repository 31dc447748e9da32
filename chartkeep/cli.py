"""Command line: run one job of the warehouse.

    python -m chartkeep.cli daily    --raw RAW --out OUT --day 2026-06-20 [--allow-empty]
    python -m chartkeep.cli backfill --raw RAW --out OUT
    python -m chartkeep.cli replay   --raw RAW --out OUT
    python -m chartkeep.cli query    --raw RAW --name current_chart_leaders [--show 20]

On a cluster, submit it with spark-submit and set spark.checkpoint.dir to a
shared folder; locally a session is created for you.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from chartkeep.plans import jobs
from chartkeep.plans import queries as q
from chartkeep.session import apply_conf, checkpoint_root


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName("chartkeep")
    try:
        return builder.getOrCreate()
    except Exception:
        from chartkeep.session import local_session

        return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chartkeep")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily", "late", "backfill", "replay", "query"):
        p = sub.add_parser(name)
        p.add_argument("--raw", required=True, help="folder of raw tables")
        if name != "query":
            p.add_argument("--out", required=True, help="warehouse folder")
        if name in ("daily", "late"):
            p.add_argument("--day", required=True, help="run date" if name == "daily" else "run dates, joined by commas")
            p.add_argument("--allow-empty", action="store_true")
        if name == "query":
            p.add_argument("--name", required=True)
            p.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = _session()
    apply_conf(spark)
    checkpoint_root(spark)
    if args.command == "daily":
        result = jobs.daily_warehouse_load(spark, args.raw, args.out, args.day, allow_empty=args.allow_empty)
    elif args.command == "late":
        result = jobs.load_late_run_dates(spark, args.raw, args.out, args.day.split(","), allow_empty=args.allow_empty)
    elif args.command == "backfill":
        result = jobs.backfill_warehouse(spark, args.raw, args.out)
    elif args.command == "replay":
        result = jobs.replay_daily_history(spark, args.raw, args.out)
    else:
        result = getattr(q, args.name)(spark, args.raw)
        result.show(args.show, truncate=False)
        return
    for row in result.orderBy(*result.columns[:2]).toLocalIterator():  # all rows, a partition at a time
        print(*row, sep="\t")


if __name__ == "__main__":
    main()
