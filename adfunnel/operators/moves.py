"""Traffic of a job before and after it moves to another campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.numeric import MONEY
from adfunnel.operators.jobchanges import job_states

DAY = 86_400
WEEK = 7 * DAY
TOTALS = ("clicks", "qualified", "spend")


def campaign_moves(changes: DataFrame) -> DataFrame:
    """Every change that gives a job another campaign than its previous change; deletes are no moves."""
    before = F.lag("state").over(Window.partitionBy("job_id").orderBy("changed_at"))
    return (job_states(changes).withColumn("before", before)
            .where("before.op <> 'delete' and state.op <> 'delete' and not before.campaign_id <=> state.campaign_id")
            .select("job_id", F.col("changed_at").alias("moved_at"),
                    F.col("before.campaign_id").alias("from_campaign"), F.col("state.campaign_id").alias("to_campaign")))


def totals_until(events: DataFrame, points: DataFrame) -> DataFrame:
    """``points`` (``job_id``, ``second`` and others) with the job's clicks, qualified applications and
    spend before that second.

    Events are summed per second, then within each day and over the days, so a busy job's events are
    spread over its days, however many points it has. Each day's first row takes the day's totals on,
    so the events are read and moved once for both sums.
    """
    second, click = F.unix_seconds("event_time"), F.col("custom_track") == "click"
    counted = events.where(F.col("custom_track").isin("click", "qualified"))
    sums = counted.groupBy("job_id", second.alias("second")).agg(
        F.count_if(click).alias("clicks"), F.count_if(~click).alias("qualified"),
        F.coalesce(F.sum(F.when(click, F.coalesce("bid", F.lit(0)).cast(MONEY))), F.lit(0)).alias("spend"))
    asked = F.struct("second", *(c for c in points.columns if c not in ("job_id", "second")))
    placed = points.dropna(subset=["job_id", "second"]).select("job_id", "second", asked.alias("point"))
    rows = sums.unionByName(placed, allowMissingColumns=True).withColumn("day", F.floor(F.col("second") / DAY))
    in_day = Window.partitionBy("job_id", "day").orderBy("second")
    before = in_day.rangeBetween(Window.unboundedPreceding, -1)
    all_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.row_number().over(in_day) == 1
    today = rows.select("job_id", "day", "point", first.alias("first"), *(F.sum(c).over(before).alias(c) for c in TOTALS),
                        *(F.when(first, F.sum(c).over(all_day)).alias(f"{c}_day") for c in TOTALS))
    days_before = Window.partitionBy("job_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    until = today.where("first or point is not null").select(
        "job_id", "point", *TOTALS, *(F.sum(f"{c}_day").over(days_before).alias(f"{c}_earlier") for c in TOTALS))
    return until.where("point is not null").select(
        "job_id", "point.*",
        *((F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_earlier", F.lit(0))).alias(c) for c in TOTALS))


def campaign_move_effect(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Clicks, qualified applications and spend of the job in the week before and after each move."""
    moves = campaign_moves(changes)
    moved = F.ceil(F.unix_micros("moved_at") / 1_000_000)  # events have whole seconds
    points = moves.select("*", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("week")).withColumn(
        "second", moved + F.col("week") * WEEK)
    until = totals_until(events, points)

    def between(total: str, start: int, name: str):
        sign = F.when(F.col("week") == start + 1, 1).when(F.col("week") == start, -1).otherwise(0)
        return F.sum(F.col(total) * sign).cast("double" if total == "spend" else "long").alias(name)
    return until.groupBy("job_id", "moved_at", "from_campaign", "to_campaign").agg(
        *(between(total, start, f"{total}_{name}") for total in TOTALS for start, name in ((-1, "before"), (0, "after"))))
