"""Jobs over the change feed of the job dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import jobchanges, moves
from adfunnel.operators.events import clean_events
from adfunnel.session import work_dir
from adfunnel.sources.history import merge_changes
from adfunnel.sources.tables import read_table


def job_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of every job and return it: the values that were valid at any time."""
    return merge_changes(read_table(spark, folder, "job_changes"), work_dir(spark, "job-history"))


def click_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Billable, expired and repeated clicks per employer and day."""
    clicks = clean_events(read_table(spark, folder, "tracking"), ("job_id", "custom_track", "bid", "uid"), stages_only=True)
    return jobchanges.click_billing(clicks.where("custom_track = 'click'"), read_table(spark, folder, "job_changes"))


def campaign_move_effect(spark: SparkSession, folder: str) -> DataFrame:
    """What moving a job to another campaign did to its traffic, applications and spend."""
    events = clean_events(read_table(spark, folder, "tracking"), ("job_id", "custom_track", "bid"))
    return moves.campaign_move_effect(events, read_table(spark, folder, "job_changes"))
