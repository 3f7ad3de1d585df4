"""Command line: ``python -m fleetlens`` (or ``spark-submit fleetlens/__main__.py``).

    batch   --trips PATH [--csv] --out DIR            the whole batch job on a trips table or CSV files
    stream  (--files DIR [--pattern GLOB] | --kafka SERVERS) --out DIR --checkpoint DIR [--analyses ...]
                                                      the streaming job, each analysis to its own sink
    query   NAME --data DIR [--rows N]                 a runnable query over a folder of tables
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from fleetlens.plans import combined_queries, csv_queries, fleet_queries, message_queries, trip_jobs, trip_queries, watch_queries
from fleetlens.plans.batch_job import run_batch
from fleetlens.session import ensure_utc
from fleetlens.sources.sinks import read_kafka
from fleetlens.sources.tables import read_trips_csv, stream_trip_messages
from fleetlens.schemas import TRIP_SCHEMA
from fleetlens.streaming import jobs


def _query(name: str):
    for module in (trip_queries, trip_jobs, message_queries, csv_queries, combined_queries, fleet_queries, watch_queries):
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch")
    batch.add_argument("--trips", required=True)
    batch.add_argument("--csv", action="store_true", help="the trips are header CSV files")
    batch.add_argument("--out", required=True)
    stream = sub.add_parser("stream")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="folder of stored topic records (Parquet, Kafka layout)")
    stream.add_argument("--pattern", default="*.parquet", help="names of the record files in --files")
    source.add_argument("--kafka", help="Kafka bootstrap servers")
    stream.add_argument("--topic", default="taxi_trips")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--analyses", nargs="+", default=list(jobs.ANALYSES))
    stream.add_argument("--console", action="store_true", help="print the analyses instead of storing them")
    stream.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    query = sub.add_parser("query")
    query.add_argument("name")
    query.add_argument("--data", required=True)
    query.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = ensure_utc(SparkSession.builder.appName(f"fleetlens-{args.command}").getOrCreate())
    if args.command == "batch":
        trips = read_trips_csv(spark, args.trips) if args.csv else spark.read.schema(TRIP_SCHEMA).parquet(args.trips)
        run_batch(trips, args.out).show(truncate=False)
    elif args.command == "stream":
        if args.kafka:
            messages = read_kafka(spark, args.kafka, args.topic)
        else:
            messages = stream_trip_messages(spark, args.files, file_name=args.pattern, topic=args.topic)
        trigger = jobs.AVAILABLE_NOW if args.available_now else None
        queries = jobs.run_stream(messages, args.out, args.checkpoint, tuple(args.analyses), trigger, quarantine=True,
                                  sink="console" if args.console else "parquet")
        jobs.await_all(queries)
    else:
        _query(args.name)(spark, args.data).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
