"""Visits cut from a stream of events, corrected by events that land late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adfunnel.functions.timeparse import event_time
from adfunnel.operators.sessions import event_pieces, join_pieces
from adfunnel.sources.facttable import ManifestTable
from adfunnel.streaming.jobs import POLL
from adfunnel.streaming.sinks import batch_entry


def start_visits(stream: DataFrame, table: ManifestTable, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Add each micro-batch's pieces of visits to ``table`` (of ``PIECE_SCHEMA``); ``sessions.visits``
    over the table gives the visits as they stand.

    A batch only writes its own events, however old they are. Entries are joined now and then, so the
    table stays about as long as its visits. A batch that is replayed after a stop replaces itself. An
    event's id is kept for good, since its copies may land at any time.
    """
    events = (stream.where("uid is not null").withColumn("event_time", event_time("ts"))
              .where("event_time is not null")
              .select("create_time", "uid", "job_id", "custom_track", "event_time")
              .dropDuplicates(["create_time"]))

    def write(batch: DataFrame, batch_id: int):
        table.write_load(join_pieces(event_pieces(batch)), batch_entry(batch_id))
        table.fold("batch", join_pieces)
    return (events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or POLL)).start())
