"""Command-line entry points for the three long-running jobs.

    python -m eventflow ingest BROKERS TOPICS --table T --checkpoint C --quarantine Q [--run N]
    python -m eventflow count-words BROKERS TOPICS --table T --checkpoint C [--quarantine Q] [--run N]
    python -m eventflow produce --runs RUNS_PARQUET (--brokers B | --folder F) [--checkpoint C]

BROKERS and TOPICS are comma-separated lists; names are trimmed, empty names
dropped and repeated topics removed. ``--folder`` replaces the broker with a
folder of envelope Parquet files, for replays and tests. ``--once`` processes
what is available and stops.

``produce`` publishes all events of the runs that have an end. With a
checkpoint it publishes the events of all runs when their time comes, until it is stopped.
"""

from __future__ import annotations

import argparse
import sys

from eventflow.session import build_session


def split_names(text: str, unique: bool) -> list[str]:
    """Comma-separated names, trimmed, without empty ones (and without repeats when ``unique``)."""
    names = [part.strip() for part in text.split(",") if part.strip()]
    return list(dict.fromkeys(names)) if unique else names


def check_consumer_args(args: list[str]) -> tuple[list[str], list[str]]:
    """Broker and topic lists from exactly two positional arguments, or a ValueError."""
    if len(args) < 2:
        raise ValueError("missing arguments")
    if len(args) > 2:
        raise ValueError("too many arguments")
    brokers, topics = split_names(args[0], False), split_names(args[1], True)
    if not brokers:
        raise ValueError("no brokers")
    if not topics:
        raise ValueError("no topics")
    return brokers, topics


def _source(spark, brokers: list[str], topics: list[str], folder: str | None):
    from eventflow.sources.topics import read_envelope_stream, read_kafka_stream

    if folder:
        return read_envelope_stream(spark, folder)
    return read_kafka_stream(spark, ",".join(brokers), topics)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventflow")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name in ("ingest", "count-words"):
        job = jobs.add_parser(name)
        job.add_argument("consumer_args", nargs="*", help="BROKERS TOPICS")
        job.add_argument("--table", required=True)
        job.add_argument("--checkpoint", required=True)
        job.add_argument("--run", type=int, help="number of this checkpoint among those of the table; counted by default")
        job.add_argument("--folder")
        job.add_argument("--once", action="store_true")
        job.add_argument("--quarantine", required=(name == "ingest"),
                         help="folder for rejected records" + ("" if name == "ingest" else " (optional)"))
    produce = jobs.add_parser("produce")
    produce.add_argument("--runs", required=True)
    target = produce.add_mutually_exclusive_group(required=True)
    target.add_argument("--brokers")
    target.add_argument("--folder")
    produce.add_argument("--checkpoint", help="keep each run's pace, and go on from here after a stop")
    produce.add_argument("--once", action="store_true", help="with a checkpoint: publish what is due and stop")
    opts = parser.parse_args(argv)

    spark = build_session()
    if opts.job == "produce":
        from eventflow.operators.producer import produced_records
        from eventflow.sources.topics import kafka_stream_sink, publish_folder, publish_kafka
        from eventflow.streaming.producer import start_producer

        if opts.checkpoint:
            sink = opts.folder or (lambda records: kafka_stream_sink(records, opts.brokers))
            start_producer(spark.read.parquet(opts.runs), sink, opts.checkpoint,
                           trigger={"availableNow": True} if opts.once else None).awaitTermination()
            return 0
        records = produced_records(spark.read.parquet(opts.runs))
        if opts.folder:
            publish_folder(records, opts.folder)
        else:
            publish_kafka(records.select("topic", "value"), opts.brokers)
        return 0

    try:
        brokers, topics = check_consumer_args(opts.consumer_args)
    except ValueError as err:
        print(f"eventflow {opts.job}: {err}", file=sys.stderr)
        return 1
    from eventflow.schemas import EVENT, WORD_TOTAL
    from eventflow.sources.keyed_table import KeyedTable

    trigger = {"availableNow": True} if opts.once else None
    stream = _source(spark, brokers, topics, opts.folder)
    key, schema = ("id", EVENT) if opts.job == "ingest" else ("word", WORD_TOTAL)
    try:
        table = KeyedTable.open(spark, opts.table)
    except Exception:
        table = KeyedTable.create(spark, opts.table, key, schema)
    if opts.job == "ingest":
        from eventflow.streaming.ingest import start_ingest

        query = start_ingest(stream, table, opts.checkpoint, opts.quarantine, topics, opts.run, trigger=trigger)
    else:
        from eventflow.streaming.quarantine import start_quarantine
        from eventflow.streaming.word_count import start_word_count

        query = start_word_count(stream, table, opts.checkpoint, topics, opts.run, trigger=trigger)
        if opts.quarantine:
            side = start_quarantine(_source(spark, brokers, topics, opts.folder), opts.quarantine,
                                    f"{opts.checkpoint.rstrip('/')}-quarantine", topics, trigger, rules="words", run=opts.run or 0)
            while query.isActive and side.isActive:  # raises as soon as one of them fails
                spark.streams.awaitAnyTermination()
                spark.streams.resetTerminated()
            side.awaitTermination()
    query.awaitTermination()
    return 0
