"""Dimension operators: company attribution, creation hours, id pools and publishers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.numeric import MONEY, half_up_ratio
from adfunnel.functions.timeparse import utc_date, utc_hour
from adfunnel.operators.events import HOUR_KEY, STAGES
from adfunnel.operators.funnel import stage_count
from adfunnel.operators.reports import job_companies


def enrich_company(facts: DataFrame, job: DataFrame) -> DataFrame:
    """Add the job's ``company_id``; the event's own campaign and group win over the job's.

    An unknown job keeps its rows with a NULL company. The join is left to
    Spark's size-based planning: the job dimension is broadcast while it is
    below the broadcast threshold and shuffled beyond it.
    """
    return facts.join(job_companies(job), "job_id", "left")


def company_hours(company: DataFrame) -> DataFrame:
    """Each company's creation date and hour (UTC); both NULL without a creation time."""
    return company.select(F.col("id").alias("company_id"), utc_date("created_date").alias("date"),
                          utc_hour("created_date").alias("hour"))


def join_on_hour(facts: DataFrame, hours: DataFrame) -> DataFrame:
    """Left join on (date, hour) to the companies created in that hour; may multiply rows."""
    return facts.join(hours.where(F.col("date").isNotNull()), ["date", "hour"], "left")


def dimension_key_pools(job: DataFrame) -> DataFrame:
    """The job dimension's id pools as (pool, id) rows, duplicates kept, NULLs left out."""
    pools = job.select(F.expr(
        "stack(4, 'job', id, 'campaign', campaign_id, 'company', company_id, 'group', group_id)"
    ).alias("pool", "id"))
    return pools.where(F.col("id").isNotNull()).select("pool", F.col("id").cast("long"))


def distinct_publishers(master_publisher: DataFrame) -> DataFrame:
    """Each non-NULL publisher id once."""
    return (master_publisher.where(F.col("id").isNotNull())
            .select(F.col("id").alias("publisher_id")).distinct())


def nullable_stage_rows(events: DataFrame) -> DataFrame:
    """Per-stage hourly measures with NULL ids kept, merged like full outer joins on the key.

    Keys whose six values are all present merge their stages into one row; a
    key holding a NULL id never equals another, so it yields one row per stage
    present. Written as one aggregate instead of joins.
    """
    complete = F.lit(True)
    for k in HOUR_KEY:
        complete = complete & F.col(k).isNotNull()
    # Events of incomplete keys keep their stage as a group key; those of complete keys merge.
    part = F.when(~complete, F.col("custom_track")).alias("part")
    click_bid = F.when(F.col("custom_track") == F.lit("click"), F.col("bid").cast(MONEY))
    merged = events.groupBy(*HOUR_KEY, part).agg(
        *[stage_count(s).alias(s) for s in STAGES],
        F.sum(click_bid).alias("bid_sum"), F.count(click_bid).alias("bid_count"))
    return merged.select(
        *HOUR_KEY, "unqualified", "qualified", "conversion", "click",
        half_up_ratio(F.col("bid_sum"), F.col("bid_count")).alias("bid_set"),
        F.col("bid_sum").cast("double").alias("spend_hour"))


def company_hour_report(events: DataFrame, company: DataFrame) -> DataFrame:
    """Unfilled per-stage hourly measures matched to the companies created in the same hour."""
    rows = nullable_stage_rows(events)
    joined = join_on_hour(rows, company_hours(company))
    return joined.select(*HOUR_KEY, "company_id", "unqualified", "qualified", "conversion", "click",
                         "bid_set", "spend_hour")
