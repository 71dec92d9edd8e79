"""Warehouse fact operators: building load rows, merging partial rows, audits and exports.

A load's rows are one per hourly key with at least one stage event. Every row
of a load carries the same ``Last_Updated_At``, the newest event time the load
took (any action), which later loads use as their checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.numeric import MONEY, half_up_ratio
from adfunnel.functions.timeparse import event_time, is_valid_ts, utc_midnight, utc_text
from adfunnel.operators.events import FUNNEL_COLUMNS, HOUR_KEY, clean_events, fill_ids
from adfunnel.operators.funnel import finish_measures, funnel_aggregates
from adfunnel.operators.reports import job_companies
from adfunnel.schemas import EXPORT_COLUMNS, FACT_COLUMN_NAMES

# Checkpoint of an empty fact table: the first load takes every event after it.
DEFAULT_CHECKPOINT = dt.datetime(1998, 1, 1, 23, 59, 59, tzinfo=dt.timezone.utc)
# Lineage label written on every fact row.
SOURCE_LABEL = "Cassandra"
COUNTS = ("unqualified", "qualified", "conversion", "click")


def default_checkpoint() -> Column:
    return F.lit(DEFAULT_CHECKPOINT).cast("timestamp")


def in_slice(lo: Column | None, hi: Column | None) -> Column | None:
    """``lo < event_time <= hi``; either bound may be open."""
    cond = None
    if lo is not None:
        cond = F.col("event_time") > lo
    if hi is not None:
        upper = F.col("event_time") <= hi
        cond = upper if cond is None else cond & upper
    return cond


def taken_events(tracking: DataFrame, lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    """Distinct events with a job and a valid ts inside ``(lo, hi]``, any action."""
    return clean_events(tracking, FUNNEL_COLUMNS, where=in_slice(lo, hi))


def slice_aggregates(taken: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per hourly key (and ``extra_keys``) of taken events: stage aggregates and newest event time.

    Keys with only non-stage actions are kept, since their times still count
    toward the load's stamp; ``fact_rows`` drops them.
    """
    return (fill_ids(taken).groupBy(*extra_keys, *HOUR_KEY)
            .agg(*funnel_aggregates(), F.max("event_time").alias("newest")))


def has_stage_event() -> Column:
    """True when the aggregated key holds at least one stage event."""
    cond = F.col(COUNTS[0]).isNotNull()
    for c in COUNTS[1:]:
        cond = cond | F.col(c).isNotNull()
    return cond


def fact_rows(aggregates: DataFrame, job: DataFrame, stamp: Column,
              extra: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows of keys with stage events, enriched with the job's company and stamped."""
    rows = finish_measures(aggregates.where(has_stage_event()))
    rows = rows.join(job_companies(job), "job_id", "left")
    return rows.select(*extra, *[c for c in FACT_COLUMN_NAMES
                                 if c not in ("Last_Updated_At", "sources")],
                       stamp.cast("timestamp").alias("Last_Updated_At"),
                       F.lit(SOURCE_LABEL).alias("sources"))


def rejected_rows(tracking: DataFrame) -> DataFrame:
    """Rows with a job whose ts is present but unusable, set aside rather than loaded."""
    return tracking.where(F.col("job_id").isNotNull() & F.col("ts").isNotNull() &
                          ~is_valid_ts("ts"))


def sink_high_water(facts: DataFrame) -> DataFrame:
    """One row: newest ``Last_Updated_At``, or the default checkpoint for an empty table."""
    return facts.agg(F.coalesce(F.max("Last_Updated_At"), default_checkpoint())
                     .alias("sink_high_water"))


def source_high_water(tracking: DataFrame) -> DataFrame:
    """One row: the newest valid event time of the whole log, NULL when there is none."""
    return tracking.agg(F.max(event_time("ts")).alias("source_high_water"))


def freshness_check(tracking: DataFrame, facts: DataFrame) -> DataFrame:
    """One row: both high-water marks and whether the log is ahead of the warehouse.

    Both maxima come from one aggregate over the union of the two narrow
    columns, so each table is scanned once and nothing is joined.
    """
    src = tracking.select(event_time("ts").alias("src"), F.lit(None).cast("timestamp").alias("sink"))
    sink = facts.select(F.lit(None).cast("timestamp").alias("src"), F.col("Last_Updated_At").alias("sink"))
    marks = src.unionByName(sink).agg(
        F.max("src").alias("source_high_water"),
        F.coalesce(F.max("sink"), default_checkpoint()).alias("sink_high_water"))
    return marks.withColumn("log_ahead", F.coalesce(
        F.col("source_high_water") > F.col("sink_high_water"), F.lit(False)))


def merge_partial_rows(facts: DataFrame) -> DataFrame:
    """Sum partial rows of the same hourly key into one row.

    Counts and spend add up (NULL only if all are NULL), ``bid_set`` is
    recomputed as spend/click, ``Last_Updated_At`` is the newest and
    ``company_id`` is taken from the newest row (ties: the greatest non-NULL).
    """
    agg = facts.groupBy(*HOUR_KEY).agg(
        *[F.sum(c).alias(c) for c in COUNTS],
        F.sum("spend_hour").alias("spend_hour"),
        F.max(F.struct("Last_Updated_At", "company_id")).alias("latest"))
    return agg.select(
        *HOUR_KEY[:4], F.col("latest.company_id").alias("company_id"), *HOUR_KEY[4:], *COUNTS,
        half_up_ratio(F.col("spend_hour"), F.col("click")).alias("bid_set"), "spend_hour",
        F.col("latest.Last_Updated_At").alias("Last_Updated_At"),
        F.lit(SOURCE_LABEL).alias("sources")).select(*FACT_COLUMN_NAMES)


def compact_facts(facts: DataFrame) -> DataFrame:
    """One row per hourly key; exact duplicate rows from retried appends count once."""
    return merge_partial_rows(facts.distinct())


def upsert_facts(facts: DataFrame, new_rows: DataFrame, job: DataFrame) -> DataFrame:
    """The fact table after merging ``new_rows`` by hourly key, company re-read from ``job``."""
    merged = merge_partial_rows(facts.distinct().unionByName(new_rows)).drop("company_id")
    return merged.join(job_companies(job), "job_id", "left").select(*FACT_COLUMN_NAMES)


def conform_fact(facts: DataFrame) -> DataFrame:
    """Rename and retype fact rows to the documented warehouse vocabulary."""
    return facts.select(
        utc_midnight("date").alias("dates"), F.col("hour").alias("hours"), "job_id",
        "publisher_id", "campaign_id", "group_id", "bid_set", "spend_hour",
        F.col("click").alias("clicks"), "conversion", "qualified", "unqualified", "company_id",
        "sources", F.col("Last_Updated_At").alias("latest_update_time"))


def export_rows(facts: DataFrame) -> DataFrame:
    """Fact rows in the 28-column text export layout (NULL where the export has no value)."""
    tz = facts.sparkSession.conf.get("spark.sql.session.timeZone")
    stamp = utc_text("Last_Updated_At", "yyyy-MM-dd HH:mm:ss.SSSSSS", tz)
    text = {
        "id": F.monotonically_increasing_id().cast("string"),
        "created_date": stamp,
        "last_modified_date": stamp,
        "is_active": F.lit("1"),
        "dates": F.date_format("date", "yyyy-MM-dd"),
        "hours": F.col("hour").cast("string"),
        "disqualified_application": F.col("unqualified").cast("string"),
        "qualified_application": F.col("qualified").cast("string"),
        "company_id": F.col("company_id").cast("string"),
        "group_id": F.col("group_id").cast("string"),
        "campaign_id": F.col("campaign_id").cast("string"),
        "publisher_id": F.col("publisher_id").cast("string"),
        "job_id": F.col("job_id").cast("string"),
        "bid_set": F.col("bid_set").cast("decimal(18,4)").cast("string"),
        "clicks": F.col("click").cast("string"),
        "spend_hour": F.col("spend_hour").cast("decimal(18,4)").cast("string"),
        "sources": F.col("sources"),
        "conversion": F.col("conversion").cast("string"),
    }
    return facts.select(*[(text[c] if c in text else F.lit(None).cast("string")).alias(c)
                          for c in EXPORT_COLUMNS])


def load_audit(facts: DataFrame) -> DataFrame:
    """Per load (distinct ``Last_Updated_At``): rows, distinct rows, clicks, spend, hour range."""
    hour_ts = utc_midnight("date") + F.make_interval(hours=F.col("hour"))
    per_row = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("Last_Updated_At").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum("click"), F.lit(0)).cast("long").alias("clicks"),
        F.coalesce(F.sum("spend_hour"), F.lit(0.0)).alias("spend"),
        F.min(hour_ts).alias("first_hour"), F.max(hour_ts).alias("last_hour"))


def retried_append_audit(facts: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) written more than once."""
    return (facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def missing_fact_keys(events: DataFrame, facts: DataFrame, checkpoint: Column) -> DataFrame:
    """Hourly keys of funnel events up to the checkpoint that no fact row holds."""
    keyed = fill_ids(events.where(F.col("event_time") <= checkpoint)).groupBy(*HOUR_KEY).agg(
        F.count(F.lit(1)).alias("log_events"),
        F.count_if(F.col("custom_track") == F.lit("click")).alias("log_clicks"))
    return keyed.join(facts.select(*HOUR_KEY).distinct(), list(HOUR_KEY), "left_anti")


def reconcile_fact_with_log(events: DataFrame, facts: DataFrame, checkpoint: Column) -> DataFrame:
    """Daily stage totals of the log (up to the checkpoint) beside those of the fact table."""
    def cnt(stage):
        return F.count_if(F.col("custom_track") == F.lit(stage))
    log = events.where(F.col("event_time") <= checkpoint).groupBy("date").agg(
        cnt("click").alias("log_click"), cnt("conversion").alias("log_conversion"),
        cnt("qualified").alias("log_qualified"), cnt("unqualified").alias("log_unqualified"),
        F.coalesce(F.sum(F.when(F.col("custom_track") == F.lit("click"),
                                F.coalesce(F.col("bid"), F.lit(0)).cast(MONEY))),
                   F.lit(0).cast("long")).cast("double").alias("log_spend"))
    fact = facts.distinct().groupBy("date").agg(
        *[F.sum(c).alias(f"fact_{c}") for c in ("click", "conversion", "qualified", "unqualified")],
        F.sum("spend_hour").alias("fact_spend"))
    joined = log.join(fact, "date", "full")
    names = ["click", "conversion", "qualified", "unqualified"]
    filled = joined.select(
        "date",
        *[x for n in names for x in (F.coalesce(f"log_{n}", F.lit(0)).cast("long").alias(f"log_{n}"),
                                      F.coalesce(f"fact_{n}", F.lit(0)).cast("long").alias(f"fact_{n}"))],
        F.coalesce("log_spend", F.lit(0.0)).alias("log_spend"),
        F.coalesce("fact_spend", F.lit(0.0)).alias("fact_spend"))
    balanced = None
    for n in [*names, "spend"]:
        eq = F.col(f"log_{n}") == F.col(f"fact_{n}")
        balanced = eq if balanced is None else balanced & eq
    return filled.withColumn("balanced", balanced)
