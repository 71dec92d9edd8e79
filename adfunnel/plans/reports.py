"""Funnel report jobs over the tracking log and the job dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import events as ev
from adfunnel.operators import reports
from adfunnel.sources.tables import read_table


def _funnel(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return ev.funnel_events(read_table(spark, folder, "tracking"), extra)


def _job(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job")


def daily_job_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel per job for recruiters' job reports."""
    return reports.daily_job_funnel(_funnel(spark, folder))


def publisher_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily publisher traffic, spend and cost per qualified application."""
    return reports.publisher_performance(_funnel(spark, folder))


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-period campaign traffic, spend, distinct jobs and cost per qualified application."""
    return reports.campaign_performance(_funnel(spark, folder))


def company_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spend and applications per employer, through each event's job."""
    return reports.company_daily_spend(_funnel(spark, folder), _job(spark, folder))


def top_jobs_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's ten jobs with the highest click spend."""
    return reports.top_jobs_by_spend(_funnel(spark, folder), 10)


def hourly_traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-of-day profile of funnel traffic per stage."""
    return reports.hourly_traffic_profile(_funnel(spark, folder))


def unique_users_per_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per job and day, overall and among clickers."""
    return reports.unique_users_per_job(_funnel(spark, folder, "uid"))


def utm_source_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel counts by normalized UTM source and medium."""
    return reports.utm_source_breakdown(_funnel(spark, folder, "utm_source", "utm_medium"))


def spend_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and clicks rolled up company > campaign > publisher for BI drill-down."""
    return reports.spend_rollup(_funnel(spark, folder), _job(spark, folder))


def jobs_without_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Posted jobs that received no funnel traffic."""
    return reports.jobs_without_traffic(_funnel(spark, folder), _job(spark, folder))


def unknown_job_events(spark: SparkSession, folder: str) -> DataFrame:
    """Job ids named by events but missing from the job dimension."""
    events = ev.clean_events(read_table(spark, folder, "tracking"), ["job_id"],
                             valid_ts_only=False)
    return reports.unknown_job_events(events, _job(spark, folder))


def click_spike_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours where a job's clicks exceed its usual level by more than three standard deviations."""
    return reports.click_spike_hours(_funnel(spark, folder))


def weekly_company_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week spend per employer."""
    return reports.weekly_company_trend(_funnel(spark, folder), _job(spark, folder))


def campaign_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per job, events whose campaign or group differ from the job's own."""
    return reports.campaign_mismatch_report(_funnel(spark, folder), _job(spark, folder))


def referrer_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel counts and spend per referring host."""
    return reports.referrer_funnel(_funnel(spark, folder, "rl"))


def utm_campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel counts, spend and distinct jobs per normalized marketing campaign tag."""
    return reports.utm_campaign_performance(_funnel(spark, folder, "utm_campaign"))


def company_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-period funnel, spend and cost per qualified application per employer."""
    return reports.company_performance(_funnel(spark, folder), _job(spark, folder))


def browser_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel counts and per-click rates per browser family."""
    return reports.browser_funnel(_funnel(spark, folder, "bn"))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """First time of each stage per session and job, and the wait from click to qualified."""
    return reports.session_funnel(_funnel(spark, folder, "id"))


def publisher_click_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Publishers whose clicks concentrate on few users compared with their peers."""
    return reports.publisher_click_anomalies(_funnel(spark, folder, "uid"))


def screen_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel counts and per-click rates per device class (phone, tablet, desktop)."""
    return reports.screen_funnel(_funnel(spark, folder, "sr"))


def job_age_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel counts and per-click rates by the age of the job posting."""
    return reports.job_age_funnel(_funnel(spark, folder), _job(spark, folder))
