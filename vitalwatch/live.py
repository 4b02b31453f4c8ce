"""Start the jobs: ``python -m vitalwatch.live monitor|archive|replay|registries``.

Messages come from and go to a log folder (``--log``) or a broker (``--brokers``, which needs Spark's
Kafka connector on the class path).
"""

from __future__ import annotations

import argparse
from collections.abc import Iterable
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from vitalwatch.plans.registries import start_registries
from vitalwatch.plans.replaying import replay_file
from vitalwatch.sources.files import read_devices_csv, read_patients_csv
from vitalwatch.sources.kafka import publish_to_topics, stream_topics
from vitalwatch.sources.topic_log import Send, stream_log
from vitalwatch.streaming.archive import start_archive
from vitalwatch.streaming.monitor import run_monitor
from vitalwatch.streaming.sinks import run_to_end
from vitalwatch.vocabulary import ALERT_TOPICS, METRIC_TOPICS


def _arguments(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="vitalwatch.live", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)
    monitor = jobs.add_parser("monitor", help="grade readings, store them and publish alerts")
    monitor.add_argument("--checkpoint", required=True, help="folder that keeps the position in the log")
    monitor.add_argument("--starting", choices=("latest", "earliest"), default="latest", help="where a first start begins")
    archive = jobs.add_parser("archive", help="store every message of all topics")
    archive.add_argument("--group", default="archive", help="consumer group; each keeps its own position")
    for job in (monitor, archive):
        job.add_argument("--store", required=True, help="folder of the tables to write")
        job.add_argument("--copy-to", metavar="MODULE:FUNCTION", type=resolve_name,
                         help="called with (table, rows, batch id) for each batch stored, to keep a database up to date")
        job.add_argument("--once", action="store_true", help="stop at the end of the log instead of waiting for more")
    replay = jobs.add_parser("replay", help="publish a readings file")
    replay.add_argument("csv", help="readings file with a header, or a folder of them")
    registries = jobs.add_parser("registries", help="load the patient and the device file")
    registries.add_argument("--patients", help="patient file with a header")
    registries.add_argument("--devices", help="device file with a header")
    registries.add_argument("--store", required=True, help="folder of the registries")
    for job in (monitor, archive, replay):
        where = job.add_mutually_exclusive_group(required=True)
        where.add_argument("--log", help="folder of the log")
        where.add_argument("--brokers", help="broker addresses, comma-separated")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = _arguments(argv)
    spark = SparkSession.builder.appName(f"vitalwatch-{args.job}").getOrCreate()
    if args.job == "registries":
        files = (args.patients and read_patients_csv(spark, args.patients), args.devices and read_devices_csv(spark, args.devices))
        for report in start_registries(*files, args.store):
            outcome = "loaded" if report.written else f"refused, {report.repeated_keys} repeated keys"
            print(f"{report.table}: {report.rows} rows, {outcome}")
        return
    target: str | Send = partial(publish_to_topics, bootstrap_servers=args.brokers) if args.brokers else args.log

    def messages(topics: Iterable[str], starting: str) -> DataFrame:
        if args.brokers:
            return stream_topics(spark, args.brokers, topics, starting)
        return stream_log(spark, args.log, topics=topics)

    if args.job == "replay":
        print(f"{replay_file(spark, args.csv, target)} messages sent")
        return
    trigger = {"availableNow": True} if args.once else None
    if args.job == "monitor":
        # A broker applies the starting position itself.
        starting = "earliest" if args.brokers else args.starting
        run_monitor(messages(METRIC_TOPICS.values(), args.starting), args.store, target, args.checkpoint, trigger, starting, args.copy_to)
    else:
        topics = [*METRIC_TOPICS.values(), *ALERT_TOPICS]
        run_to_end(start_archive(messages(topics, "earliest"), args.store, args.group, trigger, args.copy_to))


if __name__ == "__main__":
    main()
