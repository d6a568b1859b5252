"""Run one job and store its result.

    python -m chartlake reports.daily_top_artists /data/charts --out /data/reports/top_artists

The job is ``<module>.<function>`` under ``chartlake.plans``; it reads the
tables under the root folder.  With ``--out`` the result is written as
Parquet (replacing that folder); without it, the first rows are printed.
Submit it with ``spark-submit -m`` style launchers or run it directly.
"""

from __future__ import annotations

import argparse
import importlib

from chartlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chartlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function under chartlake.plans, e.g. reports.daily_top_artists")
    parser.add_argument("root", help="folder holding the tables (<name>.parquet)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"chartlake.plans.{module_name}"), func_name)
    spark = build_session(args.master)
    result = job(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
