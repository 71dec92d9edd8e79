"""Reports over the visit log, whose session ids last for a whole visit.

User ids follow a browser, so one id can act many times on one job and one publisher can hold much
of the log. Each report first reduces events to totals per second, and groups that would grow with
time are cut into blocks of bounded length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.numeric import MONEY
from adfunnel.operators.components import connected_components

WEEK = 7 * 86_400


def last_click_attribution(events: DataFrame) -> DataFrame:
    """Qualified applications per publisher and campaign of the user's last click on the job.

    A click counts for ``WEEK`` seconds. Time is cut into blocks of that length and each click also
    stands in the block after its own, so every application meets all its clicks in one block.
    """
    second, known = F.unix_seconds("event_time"), F.col("uid").isNotNull()
    click = F.struct("create_time", F.coalesce("publisher_id", F.lit(0)).alias("publisher_id"),
                     F.coalesce("campaign_id", F.lit(0)).alias("campaign_id"), second.alias("clicked"))
    moments = (events.where(F.col("custom_track").isin("click", "qualified"))
               .groupBy("uid", "job_id", second.alias("second"))
               .agg(F.max(F.when(known & (F.col("custom_track") == "click"), click)).alias("click"),
                    F.count_if(F.col("custom_track") == "qualified").alias("applications")))
    block = F.floor(F.col("second") / WEEK)
    own = moments.withColumn("block", block)
    carried = (moments.where("click is not null").withColumn("applications", F.lit(0).cast("long"))
               .withColumn("block", block + 1))
    so_far = Window.partitionBy("uid", "job_id", "block").orderBy("second").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    credited = (own.unionByName(carried).withColumn("last", F.last("click", ignorenulls=True).over(so_far))
                .where("applications > 0").withColumn("seconds", F.col("second") - F.col("last.clicked"))
                .withColumn("last", F.when(F.col("seconds") <= WEEK, F.col("last"))))
    waited = F.when(F.col("last").isNotNull(), F.col("seconds") * F.col("applications"))
    return (credited.groupBy(F.col("last.publisher_id").alias("publisher_id"),
                             F.col("last.campaign_id").alias("campaign_id"))
            .agg(F.sum("applications").alias("applications"), F.sum(waited).alias("waited"))
            .select("publisher_id", "campaign_id", "applications",
                    (F.col("waited") / F.col("applications")).alias("mean_seconds")))


def publisher_burst_hours(events: DataFrame, seconds: int = 10, min_clicks: int = 10,
                          clicks_per_user: int = 5) -> DataFrame:
    """Hours in which a publisher's clicks arrive in bursts from few users.

    A burst is the ``seconds`` from a click on, if they hold ``min_clicks`` clicks or more and at least
    ``clicks_per_user`` for each user. Unknown users count as one.
    """
    clicks = (events.where("custom_track = 'click'")
              .groupBy(F.coalesce("publisher_id", F.lit(0)).alias("publisher_id"),
                       F.unix_seconds("event_time").alias("second"), "date", "hour", "uid")
              .agg(F.count("*").alias("n"), F.sum(F.coalesce("bid", F.lit(0)).cast(MONEY)).alias("bids")))
    reached = clicks.select("publisher_id", "uid", "n", "second", F.explode(
        F.sequence(F.col("second") - (seconds - 1), F.col("second"))).alias("start"))
    bursts = (reached.groupBy("publisher_id", "start", "uid")
              .agg(F.sum("n").alias("n"), F.max(F.col("second") == F.col("start")).alias("begins"))
              .groupBy("publisher_id", "start")
              .agg(F.sum("n").alias("n"), F.count("*").alias("users"), F.max("begins").alias("begins"))
              .where(F.col("begins") & (F.col("n") >= min_clicks) & (F.col("n") >= clicks_per_user * F.col("users"))))
    inside = (bursts.select("publisher_id", F.explode(
        F.sequence("start", F.col("start") + (seconds - 1))).alias("second"))
        .distinct().withColumn("burst", F.lit(True)))
    per_user = (clicks.join(inside, ["publisher_id", "second"], "left")
                .groupBy("publisher_id", "date", "hour", "uid")
                .agg(F.sum("n").alias("clicks"), F.sum(F.when(F.col("burst"), F.col("n"))).alias("in_burst"),
                     F.sum(F.when(F.col("burst"), F.col("bids"))).alias("bids")))
    return (per_user.groupBy("publisher_id", "date", "hour")
            .agg(F.sum("clicks").alias("clicks"), F.sum("in_burst").alias("burst_clicks"),
                 F.count("in_burst").alias("burst_users"), F.sum("bids").cast("double").alias("burst_spend"))
            .where("burst_clicks > 0"))


def link_users(visits: DataFrame) -> DataFrame:
    """Each user id with the person it belongs to: ids seen in one visit are one person's.

    Every id of a visit is linked to the visit's smallest one only, so a visit with many ids gives
    as many links, not all their pairs.
    """
    seen = visits.where("uid is not null").select("id", "uid").distinct()
    least = seen.where("id is not null").groupBy("id").agg(F.min("uid").alias("least"))
    links = seen.join(least, "id", "left").select("uid", F.coalesce("least", "uid").alias("least")).distinct()
    people = connected_components(links)
    sizes = people.groupBy("component").agg(F.count("*").alias("uids"))
    return people.join(sizes, "component").select(
        F.col("node").alias("uid"), F.col("component").alias("person_id"), "uids")


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Users who pass each job's stages in order: a click, then a conversion, then a qualified
    application, all within ``WEEK`` seconds of the click.

    As in ``last_click_attribution``, a block of time also holds the block before. In it, each conversion
    takes the last click before it, and each application the latest of the clicks that conversions
    before it took: no other way is shorter.
    """
    second = F.unix_seconds("event_time")
    stages = ("click", "conversion", "qualified")
    moments = events.where("uid is not null").groupBy("uid", "job_id", second.alias("second")).agg(
        *(F.max(F.when(F.col("custom_track") == name, second)).alias(name) for name in stages))
    own = moments.withColumns({"block": F.floor(F.col("second") / WEEK), "own": F.lit(True)})
    carried = own.withColumns({"block": F.col("block") + 1, "own": F.lit(False)}).where("click is not null or conversion is not null")
    so_far = (Window.partitionBy("uid", "job_id", "block").orderBy("second")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    taken = F.when(F.col("conversion") - F.col("last_click") <= WEEK, F.col("last_click"))
    waited = F.col("qualified") - F.col("start")
    users = (own.unionByName(carried).withColumn("last_click", F.max("click").over(so_far))
             .withColumn("taken", taken).withColumn("start", F.max("taken").over(so_far)).where("own")
             .groupBy("uid", "job_id").agg(
                 F.count("click").alias("clicks"), F.count("taken").alias("conversions"), F.count("qualified").alias("applications"),
                 F.min(F.when(waited <= WEEK, waited)).alias("seconds")))
    whole = F.col("seconds").isNotNull()
    return users.groupBy("job_id").agg(
        F.count_if(F.col("clicks") > 0).alias("clicked"), F.count_if(F.col("conversions") > 0).alias("converted"),
        F.count_if(whole).alias("qualified"), F.count_if((F.col("applications") > 0) & ~whole).alias("strayed"),
        F.avg("seconds").alias("mean_seconds"))


def user_retention(events: DataFrame) -> DataFrame:
    """Users of each first day who come back on each later day, and their share of that day's new users."""
    days = events.where("uid is not null").groupBy("uid", "date").agg(F.lit(1))
    first = days.groupBy("uid").agg(F.min("date").alias("cohort_date"))
    counts = (days.join(first, "uid").groupBy("cohort_date", F.date_diff("date", "cohort_date").alias("day"))
              .agg(F.count("*").alias("users")))
    cohort = Window.partitionBy("cohort_date")
    return (counts.withColumn("cohort_users", F.max(F.when(F.col("day") == 0, F.col("users"))).over(cohort))
            .withColumn("retention", F.col("users") / F.col("cohort_users")))
