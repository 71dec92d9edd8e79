"""The reporting mart, employer reach and facts from a topic."""

import datetime as dt
import json
import os
import uuid

import duckdb
from pyspark.sql import functions as F

from adfunnel.operators import mart
from adfunnel.operators.events import funnel_events
from adfunnel.operators.reach import employer_reach, user_summaries
from adfunnel.plans.warehouse import PERIODS
from adfunnel.schemas import FACT_SCHEMA
from adfunnel.sources.jdbc import MART_TABLES, swap_statements
from adfunnel.sources.tables import read_table


def test_mart_in_steps_equals_one_refresh(spark):
    """The generated statements, run in a database of this process only."""
    at, con = dt.datetime(2024, 5, 12, 6), duckdb.connect()
    facts = [(1, dt.date(2024, 5, day), 3, 2, None, 7, 0, None, 1, None, 2, 0.5, 1.0, at.replace(hour=stamp), "x")
             for day, stamp in ((10, 6), (11, 6), (11, 12), (12, 12), (12, 12))]
    for table, columns in MART_TABLES.items():
        for name in (table, f"{table}_staging"):
            con.execute(f"CREATE TABLE {name} ({', '.join(f'{column} VARCHAR' for column in columns)})")

    def refresh(rows, until):
        table = spark.createDataFrame(rows, FACT_SCHEMA)
        results = mart.daily_results(mart.changed_dates(table, until)).select(*MART_TABLES["mart_results"]).collect()
        con.execute("DELETE FROM mart_results_staging")
        con.executemany(f"INSERT INTO mart_results_staging VALUES ({', '.join('?' * 8)})", [list(map(str, r)) for r in results])
        for statement in swap_statements() * 2:  # a repeated refresh
            con.execute(statement)
        return sorted(con.execute("SELECT * FROM mart_results").fetchall())

    refresh(facts[:2], None)
    stepwise = refresh(facts, at)
    con.execute("DELETE FROM mart_results")
    assert stepwise == refresh(facts, None)
    assert [(row[0], row[3], row[7]) for row in stepwise] == [
        ("2024-05-10", "2", "1.0"), ("2024-05-11", "4", "2.0"), ("2024-05-12", "2", "1.0")]


def test_reach_from_summaries_is_close_to_exact(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    events = funnel_events(read_table(spark, folder, "tracking"), ["uid"]).cache()
    job = read_table(spark, folder, "job")
    summaries = user_summaries(events, job)
    found = {(r.first_date, r.last_date, r.company_id): r.users
             for r in employer_reach(summaries.union(summaries), PERIODS).collect()}
    companies = job.select(F.col("id").alias("job_id"), "company_id")
    exact = {(first, last, r.company_id): r.users for first, last in PERIODS for r in (
        events.where(F.col("date").between(first, last)).join(companies, "job_id", "left")
        .groupBy("company_id").agg(F.count_distinct("uid").alias("users")).collect())}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - exact[key]) <= max(1, exact[key] / 10) for key in exact)
