"""The job dimension through time, from the feed of its changes.

Changes land out of order and more than once, and two changes of a job can have the same time. What
counts is only a change's own time and number, so that every landing order gives the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.numeric import MONEY

VALUES = ("company_id", "group_id", "campaign_id", "status")
DAY = 86_400


def job_states(changes: DataFrame) -> DataFrame:
    """Each moment at which a job changed: ``job_id``, ``changed_at`` and ``state``, the change's ``op``
    and the job's values after it. Of several changes at one time the one with the greatest number
    counts."""
    state = F.struct("op", *VALUES)
    return changes.groupBy("job_id", "changed_at").agg(F.max_by(state, "change_id").alias("state"))


def job_versions(changes: DataFrame) -> DataFrame:
    """One row per version of a job: the values valid from ``valid_from`` until ``valid_to`` (NULL
    while they last). Changes that alter nothing start no version; deleted jobs have a gap."""
    in_order = Window.partitionBy("job_id").orderBy("changed_at")
    values = F.when(F.col("state.op") != "delete", F.struct(*(f"state.{name}" for name in VALUES)))
    turns = (job_states(changes).withColumn("state", values).withColumn("before", F.lag("state").over(in_order))
             .where(~F.col("state").eqNullSafe(F.col("before"))))
    return (turns.withColumn("valid_to", F.lead("changed_at").over(in_order)).where("state is not null")
            .select("job_id", F.col("changed_at").alias("valid_from"), "valid_to", "state.*"))


def with_job_state(events: DataFrame, changes: DataFrame) -> DataFrame:
    """``events`` with ``state``, their job's latest change up to ``event_time``, however long ago: its
    ``op`` and the values after it. NULL for jobs that had no change by then.

    Events and changes meet by job and day, so a busy job's events are spread over its days. Each day
    with events also gets the state that the job had when the day began, carried on from the last
    change before.
    """
    day = F.floor(F.unix_seconds("event_time") / DAY)
    in_order = Window.partitionBy("job_id").orderBy("changed_at")
    spans = (job_states(changes).withColumn("until", F.lead("changed_at").over(in_order))
             .select("job_id", F.floor(F.unix_seconds("changed_at") / DAY).alias("day"),
                     F.struct("changed_at", "until", "state").alias("span")))
    days = events.select("job_id", day.alias("day")).distinct()
    before = Window.partitionBy("job_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    carried = (days.withColumn("latest", F.lit(None).cast(spans.schema["span"].dataType)).withColumn("asked", F.lit(True))
               .unionByName(spans.groupBy("job_id", "day").agg(F.max_by("span", "span.changed_at").alias("latest"))
                            .withColumn("asked", F.lit(False)))
               .withColumn("span", F.last("latest", ignorenulls=True).over(before))
               .where("asked and span is not null").select("job_id", "day", "span"))
    pieces = spans.unionByName(carried).select(
        F.col("job_id").alias("_job"), F.col("day").alias("_day"), "span.*")
    valid = ((F.col("job_id") == F.col("_job")) & (day == F.col("_day"))
             & (F.col("event_time") >= F.col("changed_at"))
             & (F.col("until").isNull() | (F.col("event_time") < F.col("until"))))
    return events.drop("state").join(pieces, valid, "left").drop("_job", "_day", "changed_at", "until")


def click_billing(clicks: DataFrame, changes: DataFrame) -> DataFrame:
    """Clicks per employer and day: expired ones on jobs that weren't open, invalid ones that repeat a
    user's click on the job within 24 hours, and billable ones with their bids.

    A user's clicks on a job are first reduced to one row per day, employer and kind. Only the first
    click of a day can be valid, and only if the day before had none within 24 hours of it, so no
    row needs to know more than its neighbours.
    """
    bid = F.coalesce("bid", F.lit(0)).cast(MONEY)
    open_ = F.coalesce((F.col("state.op") != "delete") & (F.col("state.status") == "open"), F.lit(False))
    moment = F.struct("event_time", "create_time", bid.alias("bid"))
    groups = (with_job_state(clicks, changes)
              .groupBy("uid", "job_id", F.col("state.company_id").alias("company_id"), open_.alias("open"), "date")
              .agg(F.count("*").alias("clicks"), F.sum(bid).alias("bids"), F.min(moment).alias("first"),
                   F.max(F.unix_seconds("event_time")).alias("last"))
              .withColumn("day", F.unix_date("date")))
    of_pair = Window.partitionBy("uid", "job_id")
    groups = (groups.withColumn("earliest", F.min("first").over(of_pair.orderBy("day").rangeBetween(0, 0)))
              .withColumn("previous", F.max("last").over(of_pair.orderBy("day").rangeBetween(-1, -1))))
    recent = F.unix_seconds("first.event_time") - F.col("previous") < DAY
    valid = F.coalesce((F.col("first") == F.col("earliest")) & ~F.coalesce(recent, F.lit(False)), F.lit(False))
    billable = (F.when(~F.col("open"), 0).when(F.col("uid").isNull(), F.col("clicks"))
                .otherwise(valid.cast("long")))
    spend = (F.when(~F.col("open"), 0).when(F.col("uid").isNull(), F.col("bids"))
             .otherwise(F.when(valid, F.col("first.bid")).otherwise(0)))
    return (groups.select("company_id", "date", "clicks", F.when(F.col("open"), 0).otherwise(F.col("clicks")).alias("expired"),
                          billable.alias("billable"), spend.alias("spend"))
            .groupBy("company_id", "date")
            .agg(F.sum("clicks").alias("clicks"), F.sum("expired").alias("expired_clicks"),
                 (F.sum("clicks") - F.sum("expired") - F.sum("billable")).alias("invalid_clicks"),
                 F.sum("billable").alias("billable_clicks"), F.sum("spend").cast("double").alias("billable_spend")))
