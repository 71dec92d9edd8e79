"""Streaming jobs run over a folder of tables until its data is drained.

Each job streams the table's files with an ``availableNow`` trigger (the
deployed trigger is a 10-second poll), waits for the stream to finish and
returns the final state of its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from adfunnel.operators import sessions
from adfunnel.operators import warehouse as wh
from adfunnel.operators.events import HOUR_KEY
from adfunnel.operators.funnel import MEASURES
from adfunnel.operators.jobchanges import VALUES
from adfunnel.plans.loads import warehouse_copy
from adfunnel.schemas import FACT_SCHEMA, JOB_CHANGES_SCHEMA, TOPIC_SCHEMA, TRACKING_SCHEMA, VISIT_SCHEMA
from adfunnel.session import work_dir
from adfunnel.sources.facttable import ManifestTable
from adfunnel.sources.tables import read_table
from adfunnel.streaming import jobs
from adfunnel.streaming.sinks import ChangelogSink
from adfunnel.streaming.sources import stream_table
from adfunnel.streaming.visits import start_visits

DRAIN = {"availableNow": True}


def _tracking(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "tracking", TRACKING_SCHEMA)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_dedupe_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log and append each event once to a clean log; returns the clean log."""
    base = work_dir(spark, "stream-dedupe")
    query = jobs.start_dedupe(_tracking(spark, folder), f"{base}/clean", f"{base}/checkpoint", DRAIN)
    _finish(query)
    return spark.read.schema(TRACKING_SCHEMA).parquet(f"{base}/clean")


def stream_hourly_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming one-hour funnel per key with a two-hour lateness bound; returns final rows."""
    base = work_dir(spark, "stream-hourly")
    schema = StructType([f for f in FACT_SCHEMA.fields if f.name in (*HOUR_KEY, *MEASURES)])
    schema = StructType([schema[c] for c in (*HOUR_KEY, *MEASURES)])
    sink = ChangelogSink(spark, f"{base}/out", schema)
    query = jobs.start_hourly_funnel(_tracking(spark, folder), sink, f"{base}/checkpoint",
                                     trigger=DRAIN)
    _finish(query)
    return sink.latest(list(HOUR_KEY)).select(*HOUR_KEY, *MEASURES)


def stream_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events the streaming hourly funnel drops as later than its two-hour bound."""
    base = work_dir(spark, "stream-late")
    side = ManifestTable(spark, f"{base}/late", TRACKING_SCHEMA)
    marks = ManifestTable(spark, f"{base}/marks", StructType(
        [StructField("max_us", LongType()), StructField("batch_id", LongType())]))
    query = jobs.start_late_events(_tracking(spark, folder), side, marks, f"{base}/checkpoint",
                                   trigger=DRAIN)
    _finish(query)
    return side.read()


def stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous load into the fact table; returns the appended rows summed per key."""
    base = work_dir(spark, "stream-load")
    facts = warehouse_copy(spark, folder)
    query = jobs.start_stream_load(_tracking(spark, folder), read_table(spark, folder, "job"),
                                   facts, f"{base}/checkpoint", DRAIN)
    _finish(query)
    streamed = [i for i in facts.loads() if i.startswith("stream-")]
    return wh.merge_partial_rows(facts.read_loads(streamed))


def stream_publisher_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-publisher daily clicks and spend; returns the totals after the stream ends."""
    base = work_dir(spark, "stream-publisher")
    sample = jobs.publisher_spend_stream(_tracking(spark, folder))
    sink = ChangelogSink(spark, f"{base}/out", sample.schema)
    query = jobs.start_publisher_spend(_tracking(spark, folder), sink, f"{base}/checkpoint",
                                       DRAIN)
    _finish(query)
    return sink.latest(["publisher_id", "date"])


QUARANTINE_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("timestamp", TimestampType()),
    StructField("key", StringType()), StructField("value", StringType())])


def stream_message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously upsert the keyed topic into a table keyed by message key; returns the table."""
    base = work_dir(spark, "stream-ingest")
    target = jobs.KeyedTarget(spark, f"{base}/target")
    quarantine = ManifestTable(spark, f"{base}/quarantine", QUARANTINE_SCHEMA)
    topic = stream_table(spark, folder, "fact_messages", TOPIC_SCHEMA)
    query = jobs.start_message_ingest(topic, target, quarantine, f"{base}/checkpoint", DRAIN)
    _finish(query)
    return target.read()


def stream_publish_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream appended fact rows out as keyed JSON messages; returns the published messages."""
    base = work_dir(spark, "stream-publish")
    facts = stream_table(spark, folder, "events_etl", FACT_SCHEMA)
    _finish(jobs.start_publish_facts(facts, f"{base}/checkpoint", DRAIN, "parquet", path=f"{base}/messages"))
    return spark.read.schema("key string, value string").parquet(f"{base}/messages")


def stream_job_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the job dimension's change feed; returns the dimension after the last change."""
    base = work_dir(spark, "stream-jobs")
    kept = {f.name: f for f in JOB_CHANGES_SCHEMA.fields}
    schema = StructType([StructField("id", LongType()), *(kept[name] for name in ("changed_at", "change_id", "op", *VALUES))])
    sink = ChangelogSink(spark, f"{base}/jobs", schema)
    changes = stream_table(spark, folder, "job_changes", JOB_CHANGES_SCHEMA)
    _finish(jobs.start_job_dimension(changes, sink, f"{base}/checkpoint", DRAIN))
    return jobs.current_jobs(sink)


def stream_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Cut the visit log into visits as it streams in; returns the visits after the last event."""
    base = work_dir(spark, "stream-visits")
    table = ManifestTable(spark, f"{base}/visits", sessions.PIECE_SCHEMA)
    _finish(start_visits(stream_table(spark, folder, "visit_log", VISIT_SCHEMA), table, f"{base}/checkpoint", DRAIN))
    return sessions.visits(table.read())
