"""Command line.

    python -m tarmac list
    python -m tarmac run top_airports --tables /data/tables [--out /data/out]
    python -m tarmac stream live-airports --landing /data/feed --run-dir /data/runs/a
    python -m tarmac stream counters-origin-carrier --kafka host:9092 --topic flights \\
        --run-dir /data/runs/b --trigger "1 second"

``run`` runs one batch job over a folder of input tables; without ``--out``
the first rows are printed, with it the result is written as Parquet to a
folder that must not exist yet.  ``stream`` starts a streaming job on feed
files landing in a folder (or on a Kafka topic) and keeps it running; its
outputs and checkpoint live under ``--run-dir``, so starting it again with
the same folder resumes where it stopped.
"""

from __future__ import annotations

import argparse
import inspect

from tarmac.plans.catalog import JOBS
from tarmac.session import build_session


def _stream_jobs():
    from tarmac.streaming import jobs

    def ingest(feed, run, trigger):
        return jobs.start_ingest(feed, f"{run}/flights", f"{run}/rejects",
                                 f"{run}/checkpoint", trigger)

    def live(job):
        return lambda feed, run, trigger: jobs.start_live_ranking(
            feed, job, f"{run}/history", f"{run}/checkpoint", trigger, echo=True)

    def counter(name):
        return lambda feed, run, trigger: jobs.start_counter_stream(
            feed, name, f"{run}/deltas", f"{run}/checkpoint", trigger)

    def snapshot(name):
        return lambda feed, run, trigger: jobs.start_snapshot_stream(
            feed, name, f"{run}/exports", f"{run}/checkpoint", trigger)

    def running(job):
        return lambda feed, run, trigger: jobs.start_running_totals(
            feed, job, f"{run}/emissions", f"{run}/checkpoint", trigger)

    table = {"ingest": ingest}
    for job in jobs.LIVE_JOBS:
        table[f"live-{job}"] = live(job)
    for job in ("airports", "carriers"):
        table[f"totals-{job}"] = running(job)
    for name in jobs.COUNTERS:
        table[f"counters-{name.replace('_', '-')}"] = counter(name)
        table[f"snapshots-{name.replace('_', '-')}"] = snapshot(name)
    return table


def _trip_stream(kind):
    def start(feed, run, trigger, tables):
        from tarmac.plans.trips import parsed_requests
        from tarmac.streaming import jobs
        keys = jobs.freeze_request_keys(parsed_requests(feed.sparkSession, tables),
                                        f"{run}/request_keys")
        if kind == "capture":
            return jobs.start_leg_capture(feed, keys, f"{run}/legs", f"{run}/checkpoint",
                                          trigger)
        return jobs.start_leg_export(feed, keys, f"{run}/exports", f"{run}/checkpoint",
                                     trigger)
    return start


TRIP_STREAMS = {"legs-capture": "capture", "legs-export": "export"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tarmac")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    run.add_argument("--flights", help="typed flight table to read instead of the feed")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    stream = sub.add_parser("stream", help="start a streaming job and keep it running")
    stream.add_argument("job", choices=sorted([*_stream_jobs(), *TRIP_STREAMS]))
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help="folder where Parquet feed files land")
    source.add_argument("--kafka", help="Kafka bootstrap servers (needs --topic)")
    stream.add_argument("--topic", help="Kafka topic of the feed")
    stream.add_argument("--run-dir", required=True, help="outputs and checkpoint")
    stream.add_argument("--tables", help="folder holding trip_requests.parquet (legs jobs)")
    stream.add_argument("--trigger", default="1 second", help="processing-time interval")
    stream.add_argument("--max-per-trigger", type=int,
                        help="files (landing) or offsets (Kafka) per micro-batch")
    args = parser.parse_args(argv)
    if (args.command == "run" and args.flights
            and "flights" not in inspect.signature(JOBS[args.job]).parameters):
        parser.error(f"{args.job} does not read flights")
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    spark = build_session()
    if args.command == "run":
        typed = {"flights": spark.read.parquet(args.flights)} if args.flights else {}
        result = JOBS[args.job](spark, args.tables, **typed)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(args.rows, truncate=False)
        return
    from tarmac.sources.feed import read_feed_stream, read_kafka_feed_stream
    if args.landing:
        feed = read_feed_stream(spark, args.landing, None, args.max_per_trigger)
    else:
        if not args.topic:
            parser.error("--kafka needs --topic")
        feed = read_kafka_feed_stream(spark, args.kafka, args.topic,
                                      max_offsets_per_trigger=args.max_per_trigger)
    trigger = {"processingTime": args.trigger}
    if args.job in TRIP_STREAMS:
        if not args.tables:
            parser.error(f"{args.job} needs --tables for the trip requests")
        query = _trip_stream(TRIP_STREAMS[args.job])(feed, args.run_dir, trigger, args.tables)
    else:
        query = _stream_jobs()[args.job](feed, args.run_dir, trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
