"""Funnel reports over distinct funnel events.

Every report aggregates before it joins: events are first reduced to per-job
(or per-job-and-day) totals, and only those small totals meet the job
dimension. Distinct counts are written as two grouping steps rather than
``count(DISTINCT ...)`` beside other aggregates, which would multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.numeric import MONEY
from adfunnel.functions.timeparse import utc_date


def _is_click() -> Column:
    return F.col("custom_track") == F.lit("click")


def _count_stage(stage: str) -> Column:
    return F.count_if(F.col("custom_track") == F.lit(stage))


def stage_totals() -> list[Column]:
    """clicks, conversions, qualified, unqualified (0 when none) and spend_sum."""
    return [
        _count_stage("click").alias("clicks"),
        _count_stage("conversion").alias("conversions"),
        _count_stage("qualified").alias("qualified"),
        _count_stage("unqualified").alias("unqualified"),
        F.coalesce(F.sum(F.when(_is_click(), F.coalesce(F.col("bid"), F.lit(0)).cast(MONEY))),
                   F.lit(0).cast(MONEY)).alias("spend_sum"),
    ]


def resum_totals() -> list[Column]:
    """Re-aggregate totals produced by ``stage_totals``."""
    return [F.sum(c).alias(c) for c in ("clicks", "conversions", "qualified", "unqualified",
                                        "spend_sum")]


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def _spend() -> Column:
    return F.col("spend_sum").cast("double").alias("spend")


def daily_job_funnel(events: DataFrame) -> DataFrame:
    """Per job and day: stage counts, spend and conversion and qualification rates per click."""
    agg = events.groupBy("job_id", "date").agg(*stage_totals())
    return agg.select("job_id", "date", "clicks", "conversions", "qualified", "unqualified",
                      _spend(), _ratio("conversions", "clicks").alias("conversion_rate"),
                      _ratio("qualified", "clicks").alias("qualified_rate"))


def publisher_performance(events: DataFrame) -> DataFrame:
    """Per publisher (NULL as the direct channel 0) and day: traffic, spend, cost per qualified."""
    agg = (events.withColumn("publisher_id", F.coalesce("publisher_id", F.lit(0)))
           .groupBy("publisher_id", "date").agg(*stage_totals()))
    return agg.select("publisher_id", "date", "clicks", "conversions", "qualified", "unqualified",
                      _spend(), _ratio("spend_sum", "qualified").alias("cost_per_qualified"))


def campaign_performance(events: DataFrame) -> DataFrame:
    """Per campaign (NULL as 0) over the whole period: traffic, spend, distinct jobs, cost per qualified."""
    per_job = (events.withColumn("campaign_id", F.coalesce("campaign_id", F.lit(0)))
               .groupBy("campaign_id", "job_id").agg(*stage_totals()))
    agg = per_job.groupBy("campaign_id").agg(*resum_totals(), F.count(F.lit(1)).alias("jobs"))
    return agg.select("campaign_id", "clicks", "conversions", "qualified", "unqualified", _spend(),
                      "jobs", _ratio("spend_sum", "qualified").alias("cost_per_qualified"))


def job_companies(job: DataFrame) -> DataFrame:
    """``job_id -> company_id`` from the job dimension (ids are unique there)."""
    return job.select(F.col("id").alias("job_id"), "company_id")


def company_daily_spend(events: DataFrame, job: DataFrame) -> DataFrame:
    """Per employer and day: stage counts and spend; unknown jobs form one NULL company per day."""
    per_job = events.groupBy("job_id", "date").agg(*stage_totals())
    attributed = per_job.join(job_companies(job), "job_id", "left")
    agg = attributed.groupBy("company_id", "date").agg(*resum_totals())
    return agg.select("company_id", "date", "clicks", "conversions", "qualified", "unqualified",
                      _spend())


def top_jobs_by_spend(events: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` jobs with the highest click spend (ties by smaller job id).

    The ``row_number() <= k`` filter lets Spark keep only each task's local top
    ``k`` per day before the shuffle.
    """
    clicks = events.where(_is_click())
    per_job = clicks.groupBy("date", "job_id").agg(
        F.sum(F.coalesce(F.col("bid"), F.lit(0)).cast(MONEY)).alias("spend_sum"),
        F.count(F.lit(1)).alias("clicks"))
    w = Window.partitionBy("date").orderBy(F.col("spend_sum").desc(), F.col("job_id").asc())
    ranked = per_job.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "job_id", _spend(),
                         "clicks")


def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    """Per hour of day and stage: events, days with events, and events per such day."""
    per_day = events.groupBy(F.col("hour").alias("hour_of_day"),
                             F.col("custom_track").alias("stage"), "date").agg(
        F.count(F.lit(1)).alias("n"))
    agg = per_day.groupBy("hour_of_day", "stage").agg(F.sum("n").alias("events"),
                                                     F.count(F.lit(1)).alias("days"))
    return agg.select("hour_of_day", "stage", "events", "days",
                      (F.col("events") / F.col("days")).alias("per_day"))


def unique_users_per_job(events: DataFrame) -> DataFrame:
    """Exact distinct users per job and day, overall and among clickers."""
    per_user = events.groupBy("job_id", "date", "uid").agg(F.max(_is_click()).alias("clicked"))
    agg = per_user.groupBy("job_id", "date").agg(
        F.count("uid").alias("users"),
        F.count_if(F.col("uid").isNotNull() & F.col("clicked")).alias("clicking_users"))
    return agg


def normalized_tag(c: str) -> Column:
    """A UTM tag trimmed of spaces and lower-cased; NULL or empty becomes ``(none)``."""
    t = F.lower(F.trim(F.col(c)))
    return F.when(t.isNull() | (t == F.lit("")), F.lit("(none)")).otherwise(t)


def utm_source_breakdown(events: DataFrame) -> DataFrame:
    """Funnel counts and spend per marketing source and medium, insensitive to case and spaces."""
    agg = events.groupBy(normalized_tag("utm_source").alias("source"),
                         normalized_tag("utm_medium").alias("medium")).agg(*stage_totals())
    return agg.select("source", "medium", "clicks", "conversions", "qualified", "unqualified",
                      _spend())


def spend_rollup(events: DataFrame, job: DataFrame) -> DataFrame:
    """Clicks and spend rolled up company > campaign > publisher with subtotals and a total.

    ``level`` 0 is the finest grain, 1 drops the publisher, 2 keeps only the
    company, 3 is the grand total.
    """
    filled = (events.withColumn("campaign_id", F.coalesce("campaign_id", F.lit(0)))
              .withColumn("publisher_id", F.coalesce("publisher_id", F.lit(0))))
    per_job = filled.groupBy("job_id", "campaign_id", "publisher_id").agg(
        F.count_if(_is_click()).alias("clicks"),
        F.coalesce(F.sum(F.when(_is_click(), F.coalesce(F.col("bid"), F.lit(0)).cast(MONEY))),
                   F.lit(0).cast(MONEY)).alias("spend_sum"))
    attributed = per_job.join(job_companies(job), "job_id", "left")
    rolled = attributed.rollup("company_id", "campaign_id", "publisher_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("spend_sum").alias("spend_sum"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
             .when(F.col("gid") == 3, 2).otherwise(3))
    return rolled.select(level.cast("int").alias("level"), "company_id", "campaign_id",
                         "publisher_id", "clicks", _spend())


def jobs_without_traffic(events: DataFrame, job: DataFrame) -> DataFrame:
    """Posted jobs that no funnel event names."""
    with_traffic = events.select("job_id").distinct()
    return (job.select(F.col("id").alias("job_id"), "company_id")
            .join(with_traffic, "job_id", "left_anti"))


def unknown_job_events(events: DataFrame, job: DataFrame) -> DataFrame:
    """Job ids that events name but the job dimension lacks, with volume and valid time range."""
    per_job = events.groupBy("job_id").agg(F.count(F.lit(1)).alias("events"),
                                           F.min("event_time").alias("first_ts"),
                                           F.max("event_time").alias("last_ts"))
    known = job.select(F.col("id").alias("job_id"))
    return per_job.join(known, "job_id", "left_anti")


def click_spike_hours(events: DataFrame, min_cells: int = 24, sigmas: float = 3.0) -> DataFrame:
    """Hours where a job's clicks exceed its mean hourly clicks by more than ``sigmas`` std devs.

    A job's cells are its hours with at least one click; only jobs with at
    least ``min_cells`` cells are judged. A job has at most one cell per hour
    of the period, so its window partition stays small however hot the job is.
    """
    cells = events.where(_is_click()).groupBy("job_id", "date", "hour").agg(
        F.count(F.lit(1)).alias("clicks"))
    w = Window.partitionBy("job_id")
    stats = cells.select("*", F.count(F.lit(1)).over(w).alias("cells"),
                         F.avg(F.col("clicks").cast("double")).over(w).alias("mean_clicks"),
                         F.stddev_pop(F.col("clicks").cast("double")).over(w).alias("std_clicks"))
    flagged = stats.where((F.col("cells") >= min_cells) &
                          (F.col("clicks") > F.col("mean_clicks") + sigmas * F.col("std_clicks")))
    return flagged.select("job_id", "date", "hour", "clicks", "mean_clicks", "std_clicks")


def weekly_company_trend(events: DataFrame, job: DataFrame) -> DataFrame:
    """Weekly spend per employer with the spend of the week seven days earlier and the change."""
    per_job = events.groupBy("job_id", F.trunc("date", "week").alias("week_start")).agg(
        F.coalesce(F.sum(F.when(_is_click(), F.coalesce(F.col("bid"), F.lit(0)).cast(MONEY))),
                   F.lit(0).cast(MONEY)).alias("spend_sum"))
    weekly = (per_job.join(job_companies(job), "job_id", "left")
              .groupBy("company_id", "week_start").agg(F.sum("spend_sum").alias("spend_sum"))
              .select("company_id", "week_start", F.col("spend_sum").cast("double").alias("spend")))
    prev = weekly.select(F.col("company_id").alias("p_company"),
                         F.date_add("week_start", 7).alias("p_week"),
                         F.col("spend").alias("prev_spend"))
    joined = weekly.join(prev, weekly["company_id"].eqNullSafe(prev["p_company"]) &
                         (weekly["week_start"] == prev["p_week"]), "left")
    return joined.select("company_id", "week_start", "spend", "prev_spend",
                         (F.col("spend") - F.col("prev_spend")).alias("change"))


def campaign_mismatch_report(events: DataFrame, job: DataFrame) -> DataFrame:
    """Per known job: events, and those whose campaign or group differs from the job's own.

    NULL equals only NULL. Events are first counted per (job, campaign, group),
    so only those counts meet the dimension.
    """
    tags = events.groupBy("job_id", "campaign_id", "group_id").agg(F.count(F.lit(1)).alias("n"))
    dim = job.select(F.col("id").alias("job_id"), F.col("campaign_id").alias("job_campaign"),
                     F.col("group_id").alias("job_group"))
    joined = tags.join(dim, "job_id", "inner")
    return joined.groupBy("job_id").agg(
        F.sum("n").alias("events"),
        F.coalesce(F.sum(F.when(~F.col("campaign_id").eqNullSafe(F.col("job_campaign")), F.col("n"))),
                   F.lit(0).cast("long")).alias("campaign_mismatches"),
        F.coalesce(F.sum(F.when(~F.col("group_id").eqNullSafe(F.col("job_group")), F.col("n"))),
                   F.lit(0).cast("long")).alias("group_mismatches"))




# Scheme, optional user info, then the host of an absolute URL.
REFERRER_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^/?#:]+)"


def referrer_host() -> Column:
    """Lower-cased host of the referrer URL; ``(direct)`` when there is no usable referrer."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col("rl"), F.lit("")), REFERRER_HOST, 1))
    return F.when(host == F.lit(""), F.lit("(direct)")).otherwise(host)


def referrer_funnel(events: DataFrame) -> DataFrame:
    """Funnel counts and spend per referring host, to see which sites send applicants."""
    agg = events.groupBy(referrer_host().alias("referrer")).agg(
        F.count(F.lit(1)).alias("events"), *stage_totals())
    return agg.select("referrer", "events", "clicks", "conversions", "qualified", "unqualified",
                      _spend())


def utm_campaign_performance(events: DataFrame) -> DataFrame:
    """Funnel counts, spend and distinct jobs per marketing campaign tag (case and spaces ignored)."""
    per_job = events.groupBy(normalized_tag("utm_campaign").alias("utm_campaign"), "job_id").agg(
        *stage_totals())
    agg = per_job.groupBy("utm_campaign").agg(*resum_totals(), F.count(F.lit(1)).alias("jobs"))
    return agg.select("utm_campaign", "clicks", "conversions", "qualified", "unqualified", _spend(),
                      "jobs", _ratio("spend_sum", "qualified").alias("cost_per_qualified"))


def company_performance(events: DataFrame, job: DataFrame) -> DataFrame:
    """Whole-period funnel per employer: jobs with traffic, stage counts, spend, cost per
    qualified application and qualified applications per click (unknown jobs: NULL company)."""
    per_job = events.groupBy("job_id").agg(*stage_totals())
    attributed = per_job.join(job_companies(job), "job_id", "left")
    agg = attributed.groupBy("company_id").agg(*resum_totals(), F.count(F.lit(1)).alias("jobs"))
    return agg.select("company_id", "jobs", "clicks", "conversions", "qualified", "unqualified",
                      _spend(), _ratio("spend_sum", "qualified").alias("cost_per_qualified"),
                      _ratio("qualified", "clicks").alias("qualified_rate"))


def browser_family() -> Column:
    """The browser name without its trailing version number; ``(unknown)`` when missing."""
    family = F.regexp_replace(F.trim(F.col("bn")), r"\s+[0-9][0-9.]*$", "")
    return F.when(family.isNull() | (family == F.lit("")), F.lit("(unknown)")).otherwise(family)


def browser_funnel(events: DataFrame) -> DataFrame:
    """Funnel counts and per-click rates per browser family, to find where applicants drop off."""
    agg = events.groupBy(browser_family().alias("browser")).agg(
        F.count(F.lit(1)).alias("events"), *stage_totals())
    return agg.select("browser", "events", "clicks", "conversions", "qualified", "unqualified",
                      _ratio("conversions", "clicks").alias("conversion_rate"),
                      _ratio("qualified", "clicks").alias("qualified_rate"))


def session_funnel(events: DataFrame) -> DataFrame:
    """Per browsing session and job: when each stage was first reached, how many stages were
    reached, and the seconds from the first click to the first qualified application.

    Only minimums are kept per group, so partial aggregation bounds the work of a session
    however many events it holds.
    """
    def first(stage: str) -> Column:
        return F.min(F.when(F.col("custom_track") == F.lit(stage), F.col("event_time")))
    agg = events.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("session_id"), "job_id").agg(
        F.count(F.lit(1)).alias("events"),
        first("click").alias("first_click"), first("conversion").alias("first_conversion"),
        first("qualified").alias("first_qualified"), first("unqualified").alias("first_unqualified"))
    reached = sum((F.col(f"first_{s}").isNotNull().cast("int")
                   for s in ("click", "conversion", "qualified", "unqualified")), F.lit(0))
    wait = F.when(F.col("first_qualified") >= F.col("first_click"),
                  F.unix_seconds("first_qualified") - F.unix_seconds("first_click"))
    return agg.select("session_id", "job_id", "events", "first_click", "first_conversion",
                      "first_qualified", "first_unqualified", reached.alias("stages_reached"),
                      wait.alias("click_to_qualified_seconds"))


def publisher_click_anomalies(events: DataFrame, min_clicks: int = 50,
                              sigmas: float = 3.0) -> DataFrame:
    """Publishers whose clicks concentrate on few users, compared with their peers.

    Per publisher (NULL as 0): clicks, distinct clicking users, clicks per
    clicking user, and the share of clicks made by its busiest user.
    ``flagged`` marks publishers with at least ``min_clicks`` clicks whose
    clicks per user or busiest-user share is more than ``sigmas`` population
    standard deviations above the mean of those publishers. Clicks are first
    counted per (publisher, user), so a user clicking millions of times is one
    row before the shuffle; the peer statistics are two numbers.
    """
    clicks = (events.where(_is_click())
              .withColumn("publisher_id", F.coalesce("publisher_id", F.lit(0))))
    per_user = clicks.groupBy("publisher_id", "uid").agg(F.count(F.lit(1)).alias("n"))
    per_pub = per_user.groupBy("publisher_id").agg(
        F.sum("n").alias("clicks"), F.count("uid").alias("clicking_users"),
        F.max(F.when(F.col("uid").isNotNull(), F.col("n"))).alias("top_user_clicks"))
    per_pub = per_pub.select(
        "publisher_id", "clicks", "clicking_users",
        F.when(F.col("clicking_users") > 0,
               F.col("clicks") / F.col("clicking_users")).alias("clicks_per_user"),
        (F.coalesce(F.col("top_user_clicks"), F.lit(0)) / F.col("clicks")).alias("top_user_share"))
    peers = per_pub.where(F.col("clicks") >= min_clicks).agg(
        F.avg("clicks_per_user"), F.stddev_pop("clicks_per_user"),
        F.avg("top_user_share"), F.stddev_pop("top_user_share")).first()

    def above(c: str, mean, std) -> Column:
        if mean is None or std is None:
            return F.lit(False)
        return F.coalesce(F.col(c) > F.lit(mean + sigmas * std), F.lit(False))
    flagged = (F.col("clicks") >= min_clicks) & (
        above("clicks_per_user", peers[0], peers[1]) | above("top_user_share", peers[2], peers[3]))
    return per_pub.withColumn("flagged", flagged)


# Screen width bounds (pixels) of the device classes: below 768 a phone, below 1280 a tablet.
PHONE_MAX_WIDTH = 768
TABLET_MAX_WIDTH = 1280


def screen_class() -> Column:
    """Device class from the screen resolution ``WxH``; ``(unknown)`` when missing or malformed."""
    width = F.when(F.col("sr").rlike(r"^[0-9]{1,5}x[0-9]{1,5}$"),
                   F.substring_index(F.col("sr"), "x", 1).cast("int"))
    return (F.when(width.isNull(), F.lit("(unknown)"))
            .when(width < PHONE_MAX_WIDTH, F.lit("phone"))
            .when(width < TABLET_MAX_WIDTH, F.lit("tablet"))
            .otherwise(F.lit("desktop")))


def screen_funnel(events: DataFrame) -> DataFrame:
    """Funnel counts and per-click rates per device class, to find layouts where applicants
    drop off."""
    agg = events.groupBy(screen_class().alias("device")).agg(
        F.count(F.lit(1)).alias("events"), *stage_totals())
    return agg.select("device", "events", "clicks", "conversions", "qualified", "unqualified",
                      _ratio("conversions", "clicks").alias("conversion_rate"),
                      _ratio("qualified", "clicks").alias("qualified_rate"))


# Posting age buckets in days (lower bounds), youngest first.
AGE_BUCKETS = ((0, "0-6 days"), (7, "7-13 days"), (14, "14-29 days"), (30, "30-89 days"),
               (90, "90+ days"))


def job_age_funnel(events: DataFrame, job: DataFrame) -> DataFrame:
    """Funnel counts and per-click rates by the posting's age (event day minus the job's
    creation day, UTC); ``(unknown)`` for unknown jobs or jobs without a creation time.

    Events are first reduced to per-job, per-day totals, and only those meet the
    job dimension.
    """
    per_day = events.groupBy("job_id", "date").agg(*stage_totals())
    created = job.select(F.col("id").alias("job_id"), utc_date("created_date").alias("created"))
    aged = per_day.join(created, "job_id", "left").withColumn(
        "age", F.datediff("date", "created"))
    bucket = F.when(F.col("age").isNull() | (F.col("age") < 0), F.lit("(unknown)"))
    for low, label in reversed(AGE_BUCKETS):
        bucket = bucket.when(F.col("age") >= low, F.lit(label))
    agg = aged.groupBy(bucket.alias("posting_age")).agg(*resum_totals())
    return agg.select("posting_age", "clicks", "conversions", "qualified", "unqualified", _spend(),
                      _ratio("conversions", "clicks").alias("conversion_rate"),
                      _ratio("qualified", "clicks").alias("qualified_rate"))
