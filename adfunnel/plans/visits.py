"""Jobs over the visit log and job titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import events as ev
from adfunnel.operators import channels, titles, visits
from adfunnel.operators.similar import similar_jobs as most_similar
from adfunnel.session import checkpoint_root
from adfunnel.sources.tables import read_table

VISIT_COLUMNS = ("job_id", "custom_track", "bid", "publisher_id", "campaign_id", "uid")


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return ev.clean_events(read_table(spark, folder, "visit_log"), VISIT_COLUMNS, stages_only=True)


def last_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Qualified applications credited to the publisher and campaign of the last click before."""
    return visits.last_click_attribution(_visits(spark, folder))


def publisher_burst_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a publisher's clicks come in bursts from few users, a sign of click fraud."""
    return visits.publisher_burst_hours(_visits(spark, folder))


def link_users(spark: SparkSession, folder: str) -> DataFrame:
    """User ids grouped into people by the visits they share."""
    return visits.link_users(read_table(spark, folder, "visit_log"))


def job_title_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel by role and city, to see which kinds of jobs convert."""
    return titles.job_title_funnel(ev.funnel_events(read_table(spark, folder, "tracking")),
                                   read_table(spark, folder, "job"))


def similar_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten jobs whose clicking users overlap most with each job's, to recommend them."""
    checkpoint_root(spark)
    clicks = _visits(spark, folder).where("custom_track = 'click' and uid is not null")
    return most_similar(clicks.select("job_id", "uid").distinct())


def ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users who pass each job's funnel in the right order and in time, to see where they drop out."""
    return visits.ordered_funnel(ev.clean_events(read_table(spark, folder, "visit_log"), VISIT_COLUMNS))


def channel_removal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Applications that would be lost without each publisher, judged by all clicks that lead up to them."""
    return channels.channel_removal_effect(_visits(spark, folder))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's new users who come back on later days."""
    return visits.user_retention(ev.clean_events(read_table(spark, folder, "visit_log"), ["uid"], require_job=False))
