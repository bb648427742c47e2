"""Run one stage of the pipeline, or the loader: ``python -m eventlake.stage_commands <command> ...``.

A stage processes what is there and stops; with ``--every`` it keeps running.
A command that is run again goes on from its checkpoint, the loader from its ledger.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from eventlake.plans.loader import load_gold_folder
from eventlake.session import build_session
from eventlake.sources.serving import ServingStore
from eventlake.sources.topic import DEFAULT_TOPIC, Topic
from eventlake.streaming import stages

# Paths that each command takes, in order.
COMMANDS = {
    "bronze": ("topic", "bronze", "checkpoint"),
    "silver": ("bronze", "silver", "quarantine", "checkpoint"),
    "gold": ("silver", "gold", "checkpoint"),
    "load": ("gold", "serving"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m eventlake.stage_commands", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    for name, paths in COMMANDS.items():
        command = commands.add_parser(name)
        for path in paths:
            command.add_argument(path, help="topic name with --servers, else its folder" if path == "topic" else f"{path} folder")
        if name == "bronze":
            command.add_argument("--servers", help="Kafka bootstrap servers")
            command.add_argument("--keep-corrupt", action="store_true", help="keep the payloads of messages that do not decode cleanly")
        if name != "load":
            command.add_argument("--every", help="keep running with this trigger interval, such as '1 minute'")
    return parser


def run_command(spark: SparkSession, argv: list[str]) -> None:
    """Run one command in a session and wait for its end."""
    args = _parser().parse_args(argv)
    if args.command == "load":
        load_gold_folder(spark, args.gold, ServingStore(spark, args.serving))
        return
    trigger = stages.Trigger(available_now=args.every is None, processing_time=args.every)
    if args.command == "bronze":
        if args.servers:
            topic = Topic(name=args.topic, transport="kafka", servers=args.servers)
        else:
            topic = Topic(name=DEFAULT_TOPIC, transport="files", path=args.topic)
        query = stages.start_bronze(spark, topic, args.bronze, args.checkpoint, trigger, keep_corrupt=args.keep_corrupt)
    elif args.command == "silver":
        query = stages.start_silver(spark, args.bronze, args.silver, args.quarantine, args.checkpoint, trigger)
    else:
        query = stages.start_gold(spark, args.silver, args.gold, args.checkpoint, trigger)
    stages.run_to_end(query)


def main() -> int:
    _parser().parse_args()
    spark = build_session(app_name="eventlake-stage")
    try:
        run_command(spark, sys.argv[1:])
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
