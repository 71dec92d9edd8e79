"""Hourly funnel jobs over the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import events as ev
from adfunnel.operators import funnel
from adfunnel.sources.tables import read_table


def hourly_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """All six funnel measures per hour and key over the whole log, one pass, no enrichment."""
    tracking = read_table(spark, folder, "tracking")
    return funnel.hourly_funnel(ev.funnel_events(tracking))


def hourly_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, mean bid and spend per hour and key, from click events only."""
    tracking = read_table(spark, folder, "tracking")
    return funnel.hourly_clicks(ev.funnel_events(tracking))


def hourly_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Event count per funnel stage, hour and key."""
    tracking = read_table(spark, folder, "tracking")
    return funnel.hourly_stage_counts(ev.funnel_events(tracking))


def hourly_stage_nullable(spark: SparkSession, folder: str) -> DataFrame:
    """Per-stage hourly aggregates keeping NULL ids as groups and skipping NULL bids."""
    tracking = read_table(spark, folder, "tracking")
    return funnel.hourly_stage_nullable(ev.funnel_events(tracking))


def merge_stage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel as four per-stage aggregates merged by full outer joins on the key."""
    tracking = read_table(spark, folder, "tracking")
    return funnel.hourly_funnel_by_joins(ev.funnel_events(tracking))


def distinct_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct action values among events that carry a job, NULL included."""
    return ev.distinct_event_types(read_table(spark, folder, "tracking"))


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Any 20 rows of the log, all columns unchanged."""
    return ev.preview_rows(read_table(spark, folder, "tracking"), n)


def merge_stage_metrics_nullable(spark: SparkSession, folder: str) -> DataFrame:
    """Per-stage aggregates without filling NULL ids or bids, merged by full outer joins on the
    key: a key with a NULL id never equals another and keeps one row per stage."""
    tracking = read_table(spark, folder, "tracking")
    return funnel.hourly_funnel_by_joins(ev.funnel_events(tracking), fill=False)
