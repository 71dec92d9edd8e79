"""The streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and output locations and
returns the running ``StreamingQuery``; the trigger is a parameter (10-second
polls by default, ``availableNow`` to drain what is there and stop).
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from adfunnel.functions.numeric import MONEY
from adfunnel.functions.timeparse import event_time, utc_date, utc_hour
from adfunnel.operators import messages as msg
from adfunnel.operators import warehouse as wh
from adfunnel.operators.events import FILLED_IDS, FUNNEL_COLUMNS, HOUR_KEY, fill_ids, is_stage
from adfunnel.operators.funnel import MEASURES, finish_measures, funnel_aggregates
from adfunnel.operators.jobchanges import VALUES
from adfunnel.schemas import MESSAGE_FIELDS, MESSAGE_FIELDS_SCHEMA
from adfunnel.sources.facttable import FactTable, HadoopFiles, ManifestTable
from adfunnel.streaming.sinks import ChangelogSink, batch_entry

# Copies of an event land at most six hours after the original; an event's id is kept a little
# longer than that after it was read.
REDELIVERY_WINDOW = "7 hours"
POLL = {"processingTime": "10 seconds"}


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or POLL))


def distinct_arrivals(stream: DataFrame, window: str = REDELIVERY_WINDOW) -> DataFrame:
    """Drop re-delivered copies of an event as they stream in.

    State is keyed by ``create_time`` and bounded by a watermark on the time an
    event is read. That time never runs backwards, so no event counts as late,
    whatever its own times are and in whatever order files land.
    """
    return (stream.withColumn("read_at", F.current_timestamp())
            .withWatermark("read_at", window)
            .dropDuplicatesWithinWatermark(["create_time"]))


# -- clean log -------------------------------------------------------------------

def start_dedupe(stream: DataFrame, out: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append each event once, all columns unchanged, to a Parquet log at ``out``."""
    cols = stream.columns
    unique = distinct_arrivals(stream).select(*cols)
    writer = (unique.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, trigger).start()


# -- hourly funnel ------------------------------------------------------------------

def hourly_funnel_stream(stream: DataFrame, delay: str = "2 hours") -> DataFrame:
    """One-hour tumbling funnel per key with a lateness bound of ``delay`` on event time."""
    events = (stream.where(F.col("job_id").isNotNull() & is_stage())
              .withColumn("event_time", event_time("ts")).where(F.col("event_time").isNotNull())
              .withWatermark("event_time", delay)
              .dropDuplicatesWithinWatermark(["create_time"]))
    agg = (fill_ids(events).groupBy(F.window("event_time", "1 hour").alias("w"), "job_id",
                                    *FILLED_IDS).agg(*funnel_aggregates()))
    return agg.select("w", "job_id", *FILLED_IDS, *[c for c in agg.columns
                                                    if c not in ("w", "job_id", *FILLED_IDS)])


def start_hourly_funnel(stream: DataFrame, sink: ChangelogSink, checkpoint: str,
                        delay: str = "2 hours", trigger: dict | None = None) -> StreamingQuery:
    """Emit updated hourly rows each micro-batch; windows older than the watermark are final
    and their state is dropped."""
    agg = hourly_funnel_stream(stream, delay)

    def write(batch: DataFrame, batch_id: int):
        sink.write(shape_hourly(batch), batch_id)
        sink.fold(list(HOUR_KEY))
    writer = (agg.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def shape_hourly(agg: DataFrame) -> DataFrame:
    """Window rows as hourly-key rows with the six measures."""
    keyed = agg.select(*[c for c in agg.columns if c != "w"],
                       utc_date("w.start").alias("date"), utc_hour("w.start").alias("hour"))
    return finish_measures(keyed).select(*HOUR_KEY, *MEASURES)


def late_events_batch(batch: DataFrame, watermark) -> DataFrame:
    """Funnel events of a micro-batch whose event time is behind ``watermark``."""
    events = (batch.where(F.col("job_id").isNotNull() & is_stage())
              .withColumn("event_time", event_time("ts")).where(F.col("event_time").isNotNull()))
    if watermark is None:
        return events.limit(0)
    return events.where(F.col("event_time") < F.timestamp_micros(F.lit(int(watermark))))


def start_late_events(stream: DataFrame, side: ManifestTable, marks: ManifestTable,
                      checkpoint: str, delay_hours: int = 2,
                      trigger: dict | None = None) -> StreamingQuery:
    """Side output of the events the hourly funnel drops as too late.

    As in the funnel, a micro-batch's watermark is the greatest event time of
    the earlier batches minus the delay; each batch records its own greatest
    event time in ``marks`` (one row per batch).
    """
    def write(batch: DataFrame, batch_id: int):
        earlier = marks.read().where(F.col("batch_id") < F.lit(batch_id))
        top = earlier.agg(F.max("max_us")).first()[0]
        watermark = None if top is None else int(top) - delay_hours * 3_600_000_000
        late = late_events_batch(batch, watermark).drop("event_time")
        side.write_load(late, batch_entry(batch_id))
        own = (batch.select(F.max(F.unix_micros(event_time("ts"))).alias("max_us"))
               .withColumn("batch_id", F.lit(batch_id).cast("long")))
        marks.write_load(own, batch_entry(batch_id))
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


# -- continuous warehouse load ---------------------------------------------------------

def start_checkpoint(facts: FactTable, state_dir: str) -> int:
    """The fact table's checkpoint, read once at first start and kept in ``state_dir``."""
    files = HadoopFiles(facts.spark, state_dir)
    path = f"{state_dir.rstrip('/')}/start.json"
    if not files.exists(path):
        value = facts.checkpoint_micros()
        micros = int(wh.DEFAULT_CHECKPOINT.timestamp() * 1_000_000) if value is None else int(value)
        files.create_exclusive(path, json.dumps({"checkpoint_micros": micros}))
    return int(json.loads(files.read_text(path))["checkpoint_micros"])


def arrivals_after(stream: DataFrame, lo: int) -> DataFrame:
    """Each newly arrived event with a job and a time after ``lo`` (epoch microseconds) once, with the
    columns that a load needs.

    Spark cannot see which rows and columns a micro-batch's function uses, so the others are dropped
    here, before events are shuffled by id and their ids are kept.
    """
    events = (stream.where(F.col("job_id").isNotNull()).withColumn("event_time", event_time("ts"))
              .where(F.col("event_time") > F.timestamp_micros(F.lit(lo))))
    return distinct_arrivals(events.select("create_time", "event_time", *FUNNEL_COLUMNS))


def start_stream_load(stream: DataFrame, job: DataFrame, facts: FactTable, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep appending hourly facts of newly arrived events after the start checkpoint.

    Each micro-batch follows the incremental load's rules on its own events
    and is appended as the load ``stream-<stream>-<batch id>``, so a replayed batch
    replaces its earlier attempt and no other stream's load. The checkpoint
    folder identifies the stream.
    """
    name = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]
    lo = start_checkpoint(facts, f"{checkpoint.rstrip('/')}_start")
    unique = arrivals_after(stream, lo)

    def write(batch: DataFrame, batch_id: int):
        taken = batch.withColumns({"date": utc_date("event_time"), "hour": utc_hour("event_time")})
        aggs = wh.slice_aggregates(taken).persist()
        try:
            stamp = aggs.agg(F.max(F.unix_micros("newest"))).first()[0]
            if stamp is not None:
                rows = wh.fact_rows(aggs, job, F.timestamp_micros(F.lit(int(stamp))))
                facts.write_load(rows, f"stream-{name}-{batch_id:012d}",
                                 {"stamp_us": int(stamp), "spans": [], "streamed": [[lo, int(stamp)]]})
                facts.fold(f"stream-{name}")
        finally:
            aggs.unpersist()
    writer = unique.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


# -- running publisher spend -------------------------------------------------------------

def publisher_spend_stream(stream: DataFrame) -> DataFrame:
    """Running clicks and spend per publisher (NULL as 0) and event date; no event is late."""
    clicks = (distinct_arrivals(stream.where(F.col("job_id").isNotNull() &
                                             (F.col("custom_track") == F.lit("click"))))
              .withColumn("event_time", event_time("ts")).where(F.col("event_time").isNotNull()))
    return (clicks.groupBy(F.coalesce("publisher_id", F.lit(0)).alias("publisher_id"),
                           utc_date("event_time").alias("date"))
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.sum(F.coalesce(F.col("bid"), F.lit(0)).cast(MONEY)).cast("double").alias("spend")))


def start_publisher_spend(stream: DataFrame, sink: ChangelogSink, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Emit updated publisher-day totals every micro-batch into a changelog."""
    def write(batch: DataFrame, batch_id: int):
        sink.write(batch, batch_id)
        sink.fold(["publisher_id", "date"])
    writer = (publisher_spend_stream(stream).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


# -- job dimension ----------------------------------------------------------------------

def job_dimension_stream(changes: DataFrame) -> DataFrame:
    """The newest change of every job, deletes included: a deleted job keeps its place, so that an
    older change that lands late cannot bring it back."""
    newest = F.max(F.struct("changed_at", "change_id", "op", *VALUES)).alias("newest")
    return changes.groupBy(F.col("job_id").alias("id")).agg(newest).select("id", "newest.*")


def start_job_dimension(changes: DataFrame, sink: ChangelogSink, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the job dimension in ``sink`` in step with a stream of changes. ``current_jobs`` reads it."""
    def write(batch: DataFrame, batch_id: int):
        sink.write(batch, batch_id)
        sink.fold(["id"])
    writer = (job_dimension_stream(changes).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def current_jobs(sink: ChangelogSink) -> DataFrame:
    """The dimension as it stands: the newest values of all jobs that aren't deleted."""
    return sink.latest(["id"]).where("op <> 'delete'").select(
        "id", *VALUES, F.col("changed_at").alias("last_changed"))


# -- message ingest ------------------------------------------------------------------------

class KeyedTarget:
    """A table keyed by message key. Each micro-batch adds its own newest messages; reading keeps the
    newest of each key, and so do the entries that are put together now and then."""

    def __init__(self, spark: SparkSession, root: str):
        self.schema = StructType([StructField("key", StringType()), StructField("timestamp", TimestampType()),
                                  StructField("partition", IntegerType()), StructField("offset", LongType()),
                                  *MESSAGE_FIELDS_SCHEMA.fields])
        self.table = ManifestTable(spark, root, self.schema)

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Per key the newest message by (timestamp, partition, offset)."""
        order = F.struct("timestamp", "partition", "offset")
        message = F.struct(*[f.name for f in self.schema.fields if f.name != "key"])
        return rows.groupBy("key").agg(F.max_by(message, order).alias("m")).select("key", "m.*")

    def upsert(self, parsed: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of parsed messages; a replayed one replaces itself."""
        self.table.write_load(self._newest(parsed), batch_entry(batch_id))
        self.table.fold("batch", self._newest)

    def read(self) -> DataFrame:
        return self._newest(self.table.read()).select("key", "timestamp", *MESSAGE_FIELDS)


def start_message_ingest(stream: DataFrame, target: KeyedTarget, quarantine: ManifestTable,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert keyed, well-formed messages into ``target``; malformed ones go to ``quarantine``."""
    def write(batch: DataFrame, batch_id: int):
        parsed, malformed = msg.parse_messages(batch)
        quarantine.write_load(malformed, batch_entry(batch_id))
        quarantine.fold("batch")
        target.upsert(parsed, batch_id)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


# -- publishing facts -----------------------------------------------------------------------

def start_publish_facts(stream: DataFrame, checkpoint: str, trigger: dict | None = None,
                        store: str = "kafka", **options: str) -> StreamingQuery:
    """Publish every appended fact row as a keyed JSON message to a Kafka topic (at least once), or to
    the folder ``path`` with ``store="parquet"`` (exactly once). ``options`` are the store's own."""
    writer = (msg.fact_messages(stream).writeStream.format(store).options(**options)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()
