"""Command line: ``python -m tempora JOB --tables DIR [--out DIR] [--set key=value ...]``.

Examples::

    python -m tempora stock_daily_lows --tables /data/records --out /data/out/daily_lows
    python -m tempora hot_cities --tables /data/records --out /data/out/hot --set margin=4.5
    python -m tempora reliable_city_count --tables /data/records
    python -m tempora load_climate_feed --tables /data/records --out /data/out/climate
    python -m tempora load_feed_folders --tables /data/feeds --out /data/out/measures \\
        --set climate=/other/climate              # else a folder per feed under --tables
    python -m tempora stream_book_daily_sales --tables /data/records --out /data/out/sales \\
        --checkpoint /data/state/sales            # add --follow to keep it running
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame

from tempora.jobs import FEED_LOADS, JOBS, STREAMS, run_job
from tempora.session import job_session


def main(argv: list[str] | None = None) -> int:
    names = sorted([*JOBS, *FEED_LOADS, *STREAMS, "robot_fault_reports", "load_feeds", "load_feed_folders"])
    ap = argparse.ArgumentParser(prog="tempora", description="Run one tempora job.")
    ap.add_argument("job", choices=names, metavar="JOB", help="job name: " + ", ".join(names))
    ap.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    ap.add_argument("--out", help="output folder (a new one for each run; a stream resumes in its own)")
    ap.add_argument("--checkpoint", help="checkpoint folder of a streaming job")
    ap.add_argument("--parts", type=int, help="number of output files")
    ap.add_argument("--follow", action="store_true",
                    help="keep a streaming job running on a one-minute trigger until stopped")
    ap.add_argument("--set", action="append", default=[], metavar="KEY=VALUE",
                    help="query parameter, for example min_weeks=3")
    args = ap.parse_args(argv)
    params = dict(kv.split("=", 1) for kv in args.set)
    spark = job_session(f"tempora-{args.job}")
    result = run_job(spark, args.job, args.tables, args.out, params, args.parts, args.checkpoint,
                     args.follow)
    if args.follow and args.job in STREAMS:
        result.awaitTermination()
        return 0
    if isinstance(result, DataFrame):
        print(f"{result.count()} current rows in {args.out}")
    elif isinstance(result, (int, float)):
        print(result)
    elif isinstance(result, dict):
        for key, value in result.items():
            if isinstance(value, dict):
                print(key + "\t" + "\t".join(f"{k}={v}" for k, v in value.items()))
            else:
                print(f"{key}\t{value}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
