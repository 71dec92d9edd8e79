"""Warehouse audits, high-water marks, conformed and exported views of the fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators import events as ev
from adfunnel.operators import mart, reach
from adfunnel.operators import warehouse as wh
from adfunnel.session import work_dir
from adfunnel.sources.facttable import HadoopFiles
from adfunnel.sources.files import read_export, write_csv
from adfunnel.sources.tables import read_table, table_path


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "events_etl")


def sink_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse checkpoint; the default when the fact table is empty or missing."""
    path = table_path(folder, "events_etl")
    if not HadoopFiles(spark, path).exists(path):
        return spark.range(1).select(wh.default_checkpoint().alias("sink_high_water"))
    return wh.sink_high_water(_facts(spark, folder))


def source_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """The newest valid event time in the whole log."""
    return wh.source_high_water(read_table(spark, folder, "tracking"))


def freshness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the log holds data newer than the warehouse checkpoint."""
    return wh.freshness_check(read_table(spark, folder, "tracking"), _facts(spark, folder))


def conform_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows in the documented warehouse vocabulary."""
    return wh.conform_fact(_facts(spark, folder))


def export_fact_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table as one CSV folder in the 28-column export layout; returns it as read back."""
    out = work_dir(spark, "fact_export_csv")
    write_csv(wh.export_rows(_facts(spark, folder)), out)
    return read_export(spark, out)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, repeated rows, clicks and spend written by each load."""
    return wh.load_audit(_facts(spark, folder))


def retried_append_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows written more than once by retried appends."""
    return wh.retried_append_audit(_facts(spark, folder))


def missing_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly keys the log holds up to the checkpoint that the fact table lacks."""
    facts = _facts(spark, folder)
    events = ev.funnel_events(read_table(spark, folder, "tracking"))
    return wh.missing_fact_keys(events, facts, _checkpoint_col(facts))


def reconcile_fact_with_log(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel totals of the fact table beside totals recomputed from the log."""
    facts = _facts(spark, folder)
    events = ev.funnel_events(read_table(spark, folder, "tracking"))
    return wh.reconcile_fact_with_log(events, facts, _checkpoint_col(facts))


def _checkpoint_col(facts: DataFrame):
    """The checkpoint as a literal, read with one small aggregate (as epoch microseconds)."""
    micros = facts.agg(F.max(F.unix_micros("Last_Updated_At"))).first()[0]
    return wh.default_checkpoint() if micros is None else F.timestamp_micros(F.lit(int(micros)))


def refresh_reporting_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Daily results per job and publisher under their names: the mart after a refresh from the start.
    ``sources.jdbc.ReportingMart`` keeps it in a relational database."""
    names = mart.dimensions(*(read_table(spark, folder, name) for name in ("job", "company", "master_publisher")))
    return mart.reporting_mart(mart.daily_results(read_table(spark, folder, "events_etl")), names)


#: First and last dates of the periods that the reach report covers unless others are given.
PERIODS = [(dt.date(2024, 5, 1), dt.date(2024, 5, 7)), (dt.date(2024, 5, 6), dt.date(2024, 5, 19)),
           (dt.date(2024, 5, 1), dt.date(2024, 5, 28))]


def employer_reach(spark: SparkSession, folder: str, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Distinct users each employer reached in each period, from daily summaries stored once."""
    stored = f"{work_dir(spark, 'hourly-facts')}/daily_users"
    events = ev.funnel_events(read_table(spark, folder, "tracking"), ["uid"])
    reach.user_summaries(events, read_table(spark, folder, "job")).write.parquet(stored)
    return reach.employer_reach(spark.read.parquet(stored), periods or PERIODS)
