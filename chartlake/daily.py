"""Load fetched responses into lasting landing, stage and history tables.

    python -m chartlake.daily /data/responses.parquet --day 2025-03-18 \\
        --landing /data/landing --stage /data/stage --history /data/history --quarantine /data/rejected

Run it once a day with the same folders.  A run that was interrupted is
completed by running it again; a finished one adds nothing.
"""

from __future__ import annotations

import argparse
import datetime as dt

from chartlake.functions.time import day_range
from chartlake.operators.ingest import run_daily
from chartlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chartlake.daily", description=__doc__.split("\n\n")[0])
    parser.add_argument("responses", help="Parquet folder or file of fetched responses")
    parser.add_argument("--day", type=dt.date.fromisoformat, help="load only responses stamped on this day")
    for name in ("landing", "stage", "history", "quarantine"):
        parser.add_argument(f"--{name}", required=True, help=f"folder of the {name} table")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    responses = spark.read.parquet(args.responses)
    if args.day:
        responses = responses.where(day_range("snapshot_ts", args.day))
    added = run_daily(spark, responses, args.landing, args.stage, args.history, args.quarantine)
    print(f"{added.count()} rows added to history")


if __name__ == "__main__":
    main()
