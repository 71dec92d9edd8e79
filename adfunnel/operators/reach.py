"""Distinct users over any period, from small summaries stored per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.operators.reports import job_companies

#: Binary logarithm of a sketch's size; the standard error is about 1.6%.
SKETCH_SIZE = 12


def user_summaries(events: DataFrame, job: DataFrame) -> DataFrame:
    """A sketch of the users of each employer's jobs per day; a day's sketch made again counts no user
    twice. Users are gathered per job before the join, so that a busy job is one row a day."""
    per_job = events.groupBy("date", "job_id").agg(F.hll_sketch_agg("uid", SKETCH_SIZE).alias("users"))
    return (per_job.join(job_companies(job), "job_id", "left").groupBy("date", "company_id")
            .agg(F.hll_union_agg("users").alias("users")))


def employer_reach(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Distinct users of each employer in each of ``periods`` (first and last date, both included)."""
    every = F.array(*(F.struct(F.lit(first).alias("first_date"), F.lit(last).alias("last_date")) for first, last in periods))
    inside = F.filter(every, lambda p: F.col("date").between(p["first_date"], p["last_date"]))
    return (summaries.select("company_id", "users", F.explode(inside).alias("period"))
            .groupBy("period.first_date", "period.last_date", "company_id")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).alias("users")))
