"""Hourly funnel measures.

One conditional aggregate computes all six measures in a single pass and a
single shuffle, instead of one aggregate per stage merged by full outer joins.
Partial aggregation before the shuffle absorbs hot keys. A stage without
events in a group stays NULL, not 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.numeric import MONEY, half_up_ratio
from adfunnel.operators.events import FILLED_IDS, HOUR_KEY, STAGES, fill_ids

# Measure columns of the hourly fact, in warehouse order.
MEASURES = ("unqualified", "qualified", "conversion", "click", "bid_set", "spend_hour")


def _stage(name: str) -> Column:
    return F.col("custom_track") == F.lit(name)


def stage_count(name: str) -> Column:
    """Number of events of one stage; NULL when the group has none."""
    return F.sum(F.when(_stage(name), F.lit(1).cast("long")))


def click_spend() -> Column:
    """Sum of click bids, a NULL bid counting 0; NULL without clicks."""
    return F.sum(F.when(_stage("click"), F.coalesce(F.col("bid"), F.lit(0)).cast(MONEY)))


def funnel_aggregates() -> list[Column]:
    """Stage counts and click spend as aggregate expressions."""
    return [
        stage_count("unqualified").alias("unqualified"),
        stage_count("qualified").alias("qualified"),
        stage_count("conversion").alias("conversion"),
        stage_count("click").alias("click"),
        click_spend().alias("spend_sum"),
    ]


def finish_measures(df: DataFrame) -> DataFrame:
    """Turn the summed spend into ``spend_hour`` and ``bid_set`` = spend/click, half up to 2 places."""
    return (df.withColumn("spend_hour", F.col("spend_sum").cast("double"))
              .withColumn("bid_set", half_up_ratio(F.col("spend_sum"), F.col("click")))
              .drop("spend_sum"))


def hourly_funnel(events: DataFrame, key=HOUR_KEY, fill: bool = True) -> DataFrame:
    """All six measures per hourly key over funnel events, in one aggregate.

    ``events`` are distinct funnel events with ``date`` and ``hour``. With
    ``fill`` NULL publisher, campaign and group ids become 0 first.
    """
    if fill:
        events = fill_ids(events)
    agg = events.groupBy(*key).agg(*funnel_aggregates())
    return finish_measures(agg).select(*key, *MEASURES)


def hourly_clicks(events: DataFrame) -> DataFrame:
    """Clicks, mean bid and spend per hourly key from click events only."""
    clicks = fill_ids(events.where(_stage("click")))
    agg = clicks.groupBy(*HOUR_KEY).agg(stage_count("click").alias("click"),
                                        click_spend().alias("spend_sum"))
    return finish_measures(agg).select(*HOUR_KEY, "click", "bid_set", "spend_hour")


def hourly_stage_counts(events: DataFrame) -> DataFrame:
    """Event count per stage and hourly key (never 0)."""
    return (fill_ids(events).groupBy(*HOUR_KEY, F.col("custom_track").alias("stage"))
            .agg(F.count(F.lit(1)).alias("events")))


def hourly_stage_nullable(events: DataFrame) -> DataFrame:
    """Per-stage hourly aggregates with NULL ids kept as their own group and NULL bids skipped.

    For clicks ``bid_set`` is the mean of non-NULL bids (half up, 2 places) and
    ``spend_hour`` their sum, both NULL when every bid is NULL; other stages
    carry no money.
    """
    is_click = F.col("stage") == F.lit("click")
    agg = (events.withColumnRenamed("custom_track", "stage")
           .groupBy(*HOUR_KEY, "stage")
           .agg(F.count(F.lit(1)).alias("events"),
                F.sum(F.col("bid").cast(MONEY)).alias("bid_sum"),
                F.count("bid").alias("bid_count")))
    return agg.select(
        *HOUR_KEY, "stage", "events",
        F.when(is_click, half_up_ratio(F.col("bid_sum"), F.col("bid_count"))).alias("bid_set"),
        F.when(is_click, F.col("bid_sum").cast("double")).alias("spend_hour"))


def stage_aggregate(events: DataFrame, stage: str, fill: bool = True) -> DataFrame:
    """One stage's hourly aggregate, the way the warehouse load first computed it.

    Clicks carry ``bid_set``, ``spend_hour`` and ``click``; other stages only
    their count. With ``fill`` NULL ids and click bids become 0 (a NULL bid
    lowers the mean); without it NULL ids form their own groups and the mean
    skips NULL bids.
    """
    df = events.where(_stage(stage))
    if fill:
        df = fill_ids(df)
    if stage != "click":
        return df.groupBy(*HOUR_KEY).agg(F.count(F.lit(1)).alias(stage))
    bid = F.coalesce(F.col("bid"), F.lit(0)) if fill else F.col("bid")
    agg = df.groupBy(*HOUR_KEY).agg(F.sum(bid.cast(MONEY)).alias("bid_sum"),
                                    F.count(bid).alias("bid_count"),
                                    F.count(F.lit(1)).alias("click"))
    return agg.select(*HOUR_KEY,
                      half_up_ratio(F.col("bid_sum"), F.col("bid_count")).alias("bid_set"),
                      F.col("bid_sum").cast("double").alias("spend_hour"), "click")


def merge_stage_metrics(stage_frames: list[DataFrame], key=HOUR_KEY) -> DataFrame:
    """Full outer equi-joins on the hourly key merge per-stage aggregates.

    A stage missing from a key stays NULL. Keys compare with plain equality,
    so a key holding a NULL id never merges and yields one row per stage.
    Kept for parity with per-stage reporting; ``hourly_funnel`` computes the
    same measures without any join.
    """
    merged = reduce(lambda a, b: a.join(b, list(key), "full"), stage_frames)
    for name in MEASURES:
        if name not in merged.columns:
            merged = merged.withColumn(name, F.lit(None).cast("long"))
    return merged.select(*key, *MEASURES)


def hourly_funnel_by_joins(events: DataFrame, fill: bool = True) -> DataFrame:
    """The funnel as four stage aggregates merged by joins (a cross-check of ``hourly_funnel``)."""
    return merge_stage_metrics([stage_aggregate(events, s, fill) for s in STAGES])


__all__ = ["MEASURES", "FILLED_IDS", "hourly_funnel", "hourly_clicks", "hourly_stage_counts",
           "hourly_stage_nullable", "merge_stage_metrics", "stage_aggregate",
           "hourly_funnel_by_joins", "funnel_aggregates", "finish_measures"]
