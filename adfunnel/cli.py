"""Command line: run one warehouse load, with every connection given as options.

    python -m adfunnel.cli load --tracking-path LOG --job-path JOB --facts FACTS
    python -m adfunnel.cli load --tracking-format org.apache.spark.sql.cassandra \\
        --tracking-option keyspace=ks --tracking-option table=tracking \\
        --job-format jdbc --job-option url=jdbc:... --job-option dbtable=job --facts FACTS

``--facts`` is the fact-table folder; ``--facts-url jdbc:...`` with ``--facts-option`` names a
relational warehouse instead, whose checkpoint is read and which receives the load. Formats and options go straight to
``spark.read``; nothing about hosts or credentials is built in.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from adfunnel.plans import loads
from adfunnel.session import build_session
from adfunnel.sources.facttable import FactTable
from adfunnel.sources.jdbc import JdbcOptions, RelationalFacts


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def _read(spark: SparkSession, fmt: str, path: str | None, options: list[str]) -> DataFrame:
    reader = spark.read.format(fmt).options(**_options(options))
    return reader.load(path) if path else reader.load()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adfunnel")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load events newer than the fact table's checkpoint")
    for name in ("tracking", "job"):
        load.add_argument(f"--{name}-format", default="parquet")
        load.add_argument(f"--{name}-path")
        load.add_argument(f"--{name}-option", action="append", default=[])
    target = load.add_mutually_exclusive_group(required=True)
    target.add_argument("--facts", help="fact-table folder")
    target.add_argument("--facts-url", help="JDBC address of a warehouse with the fact table")
    load.add_argument("--facts-option", action="append", default=[], help="JDBC option, such as user=...")
    load.add_argument("--facts-table", default="events_etl", help="fact table in that warehouse; "
                      "loads are staged in the table of that name with _staging at its end")
    load.add_argument("--adopt", help="existing Parquet fact table to start from")
    load.add_argument("--lo", help="window start (exclusive), yyyy-MM-dd HH:mm:ss")
    load.add_argument("--hi", help="window end (inclusive), yyyy-MM-dd HH:mm:ss")
    load.add_argument("--master")
    stream = sub.add_parser("stream-load", help="keep loading newly arrived log files")
    stream.add_argument("--tracking-dir", required=True, help="folder the log's Parquet files land in")
    stream.add_argument("--job-format", default="parquet")
    stream.add_argument("--job-path")
    stream.add_argument("--job-option", action="append", default=[])
    stream.add_argument("--facts", required=True, help="fact-table folder")
    stream.add_argument("--checkpoint", required=True, help="shared folder for the stream's progress")
    stream.add_argument("--trigger-seconds", type=int, default=10)
    stream.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "load" and args.facts_url and (args.adopt or args.lo or args.hi):
        parser.error("--adopt, --lo and --hi need --facts")
    if args.command == "stream-load":
        return _stream_load(args)

    spark = build_session("adfunnel-load", master=args.master)
    tracking = _read(spark, args.tracking_format, args.tracking_path, args.tracking_option)
    job = _read(spark, args.job_format, args.job_path, args.job_option)
    if args.facts_url:
        conn = JdbcOptions(args.facts_url, extra=_options(args.facts_option))
        written = loads.relational_load(tracking, job, RelationalFacts(
            spark, conn, args.facts_table, f"{args.facts_table}_staging"))
        print(f"load: {written} rows")
        return 0
    facts = FactTable(spark, args.facts)
    if args.adopt and not facts.exists():
        facts.adopt(args.adopt, "existing")
    if args.lo and args.hi:
        fmt = "%Y-%m-%d %H:%M:%S"
        result = loads.load_window(tracking, job, facts, dt.datetime.strptime(args.lo, fmt),
                                   dt.datetime.strptime(args.hi, fmt))
    else:
        result = loads.incremental_load(tracking, job, facts)
    written = 0 if result.stamp_micros is None else result.rows.count()
    print(f"load {result.load_id}: {written} rows")
    return 0


def _stream_load(args) -> int:
    from adfunnel.schemas import TRACKING_SCHEMA
    from adfunnel.streaming import jobs
    from adfunnel.streaming.sources import stream_table
    spark = build_session("adfunnel-stream-load", master=args.master)
    job = _read(spark, args.job_format, args.job_path, args.job_option)
    facts = FactTable(spark, args.facts)
    stream = stream_table(spark, args.tracking_dir, "tracking", TRACKING_SCHEMA)
    query = jobs.start_stream_load(stream, job, facts, args.checkpoint,
                                   {"processingTime": f"{args.trigger_seconds} seconds"})
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
