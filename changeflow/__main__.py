"""Run jobs over landed tables, or the live flow from a topic to the dashboard's tables.

    python -m changeflow run JOB SOURCE_DIR [OUTPUT_DIR]     one job; its first rows, or all as Parquet
    python -m changeflow live TABLES CHECKPOINT --brokers HOSTS --topic TOPIC
    python -m changeflow live TABLES CHECKPOINT --folder RECORDS
    python -m changeflow page TABLES                         the dashboard page from the live tables

SOURCE_DIR holds the landed tables (broker_records.parquet, ...).  ``live`` writes Bronze,
Silver and Gold below TABLES, batch by batch, and resumes from CHECKPOINT.
"""

from __future__ import annotations

import argparse
import sys

from changeflow.plans import dashboard
from changeflow.plans.catalog import JOBS
from changeflow.session import build_session, prepare, storage_settings
from changeflow.sources import feed
from changeflow.streaming import medallion, replay


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser("changeflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    top.add_argument("--s3-endpoint", help="address of S3-compatible storage")
    top.add_argument("--s3-path-style", action="store_true", help="name buckets in the path instead of the host")
    commands = top.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("source")
    run.add_argument("output", nargs="?")
    live = commands.add_parser("live")
    live.add_argument("tables")
    live.add_argument("checkpoint")
    source = live.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers")
    source.add_argument("--folder", help="take records from Parquet files that arrive here")
    live.add_argument("--topic", default="rc-changes")
    live.add_argument("--seconds", type=int, default=10, help="time between batches; 0 takes what is there and stops")
    commands.add_parser("page").add_argument("tables")
    return top


def main(argv: list[str]) -> int:
    options = parser().parse_args(argv)
    spark = build_session(f"changeflow-{options.command}", extra=storage_settings(options.s3_endpoint, options.s3_path_style))
    if options.command == "live":
        prepare(spark)
        records = (replay.incoming_files(spark, options.folder) if options.folder
                   else feed.kafka_records(spark, options.brokers, options.topic))
        medallion.start(records, options.tables, options.checkpoint, options.seconds or None).awaitTermination()
        return 0
    result = dashboard.live_page(spark, options.tables) if options.command == "page" else JOBS[options.job](spark, options.source)
    if getattr(options, "output", None):
        result.write.mode("overwrite").parquet(options.output)
    else:
        result.show(40, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
