"""The reporting mart: daily results per job and publisher under their names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.numeric import MONEY

#: Measures of the mart and the fact columns that they sum.
MEASURES = {"clicks": "click", "conversions": "conversion", "qualified": "qualified", "unqualified": "unqualified"}


def _name(column: str) -> Column:
    trimmed = F.trim(column)
    return F.when(trimmed != "", trimmed)


def daily_results(facts: DataFrame) -> DataFrame:
    """Measures per date, job and publisher; rows that were appended twice count once."""
    return facts.distinct().groupBy("date", "job_id", "publisher_id").agg(
        *(F.sum(F.coalesce(column, F.lit(0))).alias(name) for name, column in MEASURES.items()),
        F.sum(F.coalesce(F.col("spend_hour").cast(MONEY), F.lit(0))).cast("double").alias("spend"))


def changed_dates(facts: DataFrame, until: dt.datetime | None) -> DataFrame:
    """All facts of the dates that have facts stamped after ``until``; all facts if that is None."""
    if until is None:
        return facts
    return facts.join(facts.where(F.col("Last_Updated_At") > F.lit(until)).select("date").distinct(), "date", "left_semi")


def dimensions(job: DataFrame, company: DataFrame, publisher: DataFrame) -> dict[str, DataFrame]:
    """One table per dimension, one row per id. A publisher that stands in several rows takes the first
    of its names in the order of their characters."""
    return {
        "job": job.select(F.col("id").alias("job_id"), _name("title").alias("job_title"), "company_id"),
        "company": company.select(F.col("id").alias("company_id"), _name("name").alias("company_name")),
        "publisher": publisher.groupBy(F.col("id").alias("publisher_id")).agg(F.min(_name("name")).alias("publisher_name"))}


def reporting_mart(results: DataFrame, names: dict[str, DataFrame]) -> DataFrame:
    """``results`` under the names of their dimensions; missing ones are NULL and drop nothing."""
    return (results.join(names["job"], "job_id", "left").join(names["company"], "company_id", "left")
            .join(names["publisher"], "publisher_id", "left")
            .select("date", "job_id", "publisher_id", "job_title", "company_id", "company_name", "publisher_name",
                    *MEASURES, "spend"))
