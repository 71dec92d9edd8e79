"""Visits: a user's events that follow each other without a long pause.

Events become pieces, one per user, start and job, with the totals that a visit reports. Joining
pieces gives pieces again, and the order in which they are joined doesn't matter. So events can be
added in any portions, and one that lands late lengthens a visit or joins two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Seconds without an event after which a new visit starts.
PAUSE = 1_800
DAY = 86_400
TOTALS = ("events", "clicks", "qualified")
PIECE_SCHEMA = StructType([StructField("uid", StringType()),
                           *(StructField(name, LongType()) for name in ("job_id", "first", "last", *TOTALS))])


def event_pieces(events: DataFrame) -> DataFrame:
    """Events with ``uid``, ``job_id``, ``custom_track`` and ``event_time`` as pieces of a second each."""
    second = F.unix_seconds("event_time")
    return events.groupBy("uid", "job_id", second.alias("first")).agg(
        F.max(second).alias("last"), F.count("*").alias("events"),
        F.count_if(F.col("custom_track") == "click").alias("clicks"),
        F.count_if(F.col("custom_track") == "qualified").alias("qualified"))


def join_pieces(pieces: DataFrame) -> DataFrame:
    """One piece per visit and job. A user's pieces are joined within each day first, so that a very
    busy user's days are joined by several tasks."""
    return _joined(_joined(pieces, "uid", F.floor(F.col("first") / DAY)), "uid")


def _joined(pieces: DataFrame, *group) -> DataFrame:
    by_start = Window.partitionBy(*group).orderBy("first")
    reached = F.max("last").over(by_start.rangeBetween(Window.unboundedPreceding, -1))
    starts = reached.isNull() | (F.col("first") - reached > PAUSE)
    visit = F.max(F.when(F.col("starts"), F.col("first"))).over(
        by_start.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (pieces.withColumn("starts", starts).withColumn("visit", visit)
            .groupBy("uid", "job_id", F.col("visit").alias("first"))
            .agg(F.max("last").alias("last"), *(F.sum(name).alias(name) for name in TOTALS)))


def visits(pieces: DataFrame) -> DataFrame:
    """One row per visit, from pieces that may still need joining."""
    return (join_pieces(pieces).groupBy("uid", "first")
            .agg(F.max("last").alias("last"), *(F.sum(name).alias(name) for name in TOTALS),
                 F.count("job_id").alias("jobs"))
            .select("uid", F.timestamp_seconds("first").alias("visit_start"),
                    F.timestamp_seconds("last").alias("visit_end"), *TOTALS, "jobs"))
