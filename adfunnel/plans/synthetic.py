"""Generating load-test event logs from the dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators.synthetic import synthesize_events as synthesize
from adfunnel.session import work_dir
from adfunnel.sources.tables import read_table


def append_events(events: DataFrame, log_path: str) -> None:
    """Append generated events to an event log folder."""
    events.write.mode("append").parquet(log_path)


def synthesize_events(spark: SparkSession, folder: str, n: int = 1_000_000, seed: int = 42,
                      start: dt.datetime = dt.datetime(2024, 6, 1), span_seconds: int = 86400
                      ) -> DataFrame:
    """Generate ``n`` reproducible events from the folder's job and publisher tables, append them
    to a new event log and return them as written."""
    events = synthesize(spark, read_table(spark, folder, "job"),
                        read_table(spark, folder, "master_publisher"), n, seed, start, span_seconds)
    log = work_dir(spark, "synthetic_tracking")
    append_events(events, log)
    return spark.read.parquet(log)
