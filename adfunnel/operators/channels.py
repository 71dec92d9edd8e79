"""What each publisher adds to the applications that clicks lead to.

The clicks of a user on a job form a path over publishers that ends in an application or without one.
All paths together give a Markov chain: the chance of each next step depends on the publisher alone.
A publisher's effect is the share of applications that is lost when every path reaching it fails.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
#: Effects below this are rounding errors of the solution.
LEAST_EFFECT = 1e-9


def click_paths(events: DataFrame) -> DataFrame:
    """The clicks of each path: those of a user on a job up to the first qualified application."""
    second = F.unix_seconds("event_time")
    known = events.where("uid is not null and job_id is not null")
    won = (known.where("custom_track = 'qualified'").groupBy("uid", "job_id")
           .agg(F.min(second).alias("won_at")))
    clicks = known.where("custom_track = 'click'").select(
        "uid", "job_id", second.alias("second"), "create_time",
        F.coalesce("publisher_id", F.lit(0)).alias("publisher_id"))
    return (clicks.join(won, ["uid", "job_id"], "left").where("won_at is null or second <= won_at")
            .select("uid", "job_id", "second", "create_time", "publisher_id",
                    F.col("won_at").isNotNull().alias("won")))


def path_steps(clicks: DataFrame) -> DataFrame:
    """How often each step occurs: ``source`` (NULL: the start), ``target`` (NULL: the end), whether an
    end is ``won``, and ``steps``.

    Steps are found within each day of a path; then the days, one row each, are put in a row.
    """
    order, path = F.struct("second", "create_time"), ["uid", "job_id", "won"]
    daily = clicks.withColumn("day", F.floor(F.col("second") / DAY))
    in_day = Window.partitionBy(*path, "day").orderBy("second", "create_time")
    within = (daily.withColumn("source", F.lag("publisher_id").over(in_day)).where("source is not null")
              .select("source", F.col("publisher_id").alias("target"), F.lit(False).alias("won")))
    days = daily.groupBy(*path, "day").agg(F.min_by("publisher_id", order).alias("opens"),
                                           F.max_by("publisher_id", order).alias("closes"))
    by_day = Window.partitionBy(*path).orderBy("day")
    linked = days.select("*", F.lag("closes").over(by_day).alias("before"), F.lead("day").over(by_day).alias("after"))
    between = linked.select(F.col("before").alias("source"), F.col("opens").alias("target"), F.lit(False).alias("won"))
    ends = linked.where("after is null").select(F.col("closes").alias("source"), F.lit(None).cast("long").alias("target"), "won")
    return within.union(between).union(ends).groupBy("source", "target", "won").agg(F.count("*").alias("steps"))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """``publisher_id``, ``effect`` and share of the ``applications`` for every publisher in ``steps``.

    With N the expected clicks on each publisher between any two, and h the chance of an application
    from each, the start reaches publisher i with the chance N[start, i] / N[i, i]; without i, that
    chance times h[i] is lost.
    """
    inner = steps[steps.target.notna()]
    places = np.unique(inner.target.astype("int64"))
    size = len(places)

    def row(source: pd.Series) -> np.ndarray:  # the start comes after all publishers
        return np.where(source.isna(), size, np.searchsorted(places, source.fillna(0).astype("int64")))
    chance, won = np.zeros((size + 1, size)), np.zeros(size + 1)
    np.add.at(chance, (row(inner.source), np.searchsorted(places, inner.target.astype("int64"))), inner.steps)
    ended = steps[steps.target.isna()]
    total = chance.sum(axis=1)
    np.add.at(total, row(ended.source), ended.steps)
    np.add.at(won, row(ended.source[ended.won]), ended.steps[ended.won])
    chance, won = chance / total[:, None], won / total
    visits = np.linalg.inv(np.eye(size) - chance[:size])
    from_each = visits @ won[:size]
    overall = chance[size] @ from_each
    lost = chance[size] @ visits / np.diag(visits) * from_each
    effect = lost / overall if overall > 0 else np.zeros(size)
    effect = np.where(effect < LEAST_EFFECT, 0.0, effect)
    applied = ended.steps[ended.won].sum()
    shared = effect / effect.sum() * applied if applied else effect
    return pd.DataFrame({"publisher_id": places, "effect": effect, "applications": shared})


def channel_removal_effect(events: DataFrame) -> DataFrame:
    """Paths, won paths, removal effect and share of the applications of each publisher.

    Paths and steps are counted by Spark over all events. What is solved in one piece is the table of
    steps between publishers, whose size depends on the number of publishers alone: memory for 5,000
    of them is under a gigabyte.
    """
    clicks = click_paths(events)
    effects = (path_steps(clicks).groupBy(F.lit(1).alias("chain"))
               .applyInPandas(removal_effects, "publisher_id long, effect double, applications double"))
    per_publisher = (clicks.groupBy("publisher_id", "uid", "job_id", "won").agg(F.lit(1))
                     .groupBy("publisher_id").agg(F.count("*").alias("paths"), F.count_if("won").alias("won_paths")))
    return per_publisher.join(effects, "publisher_id").select(
        "publisher_id", "paths", "won_paths", "effect", "applications")
