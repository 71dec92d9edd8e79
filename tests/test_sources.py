"""Sources and sinks: CSV, topics, JDBC and Cassandra options, the command line, SQL over frames."""

import json
import os

import duckdb
from pyspark.sql import functions as F

from adfunnel import cli
from adfunnel.operators.sqlviews import sql_over
from adfunnel.plans import loads
from adfunnel.schemas import EXPORT_COLUMNS
from adfunnel.session import work_dir
from adfunnel.sources import cassandra, files, jdbc
from adfunnel.sources.facttable import FactTable
from adfunnel.sources.tables import read_table


def test_csv_round_trip_keeps_text_and_nulls(spark, sf001):
    export = read_table(spark, sf001, "fact_export")
    path = work_dir(spark, "csv")
    files.write_csv(export, path)
    back = files.read_export(spark, path)
    assert back.columns == EXPORT_COLUMNS
    assert back.exceptAll(export).count() == 0 and export.exceptAll(back).count() == 0
    assert spark.read.text(path).where(F.col("value").startswith("id,created_by")).count() >= 1


def test_jdbc_and_cassandra_options():
    # Host names and credentials are made up for the test.
    conn = jdbc.JdbcOptions(url="jdbc:example://warehouse/db", user="u", password="p",
                            driver="org.example.Driver", extra={"fetchsize": "100"})
    opts = conn.as_options()
    assert opts["url"].startswith("jdbc:") and opts["user"] == "u" and opts["fetchsize"] == "100"
    assert "max(" in jdbc.checkpoint_query() and "Last_Updated_At" in jdbc.checkpoint_query()
    conf = cassandra.connection_conf("10.0.0.1", user="u", password="p")
    assert conf["spark.cassandra.connection.host"] == "10.0.0.1"
    assert conf["spark.cassandra.connection.port"] == "9042"


def test_relational_append_adds_a_load_once():
    con = duckdb.connect()
    for name in ("facts", "staging"):
        con.execute(f"CREATE TABLE {name} (job_id BIGINT, Last_Updated_At TIMESTAMP)")
    statement = jdbc.append_statement("facts", "staging", ["job_id", "Last_Updated_At"])
    con.execute("INSERT INTO staging VALUES (1, '2024-05-12 10:00:00'), (2, '2024-05-12 10:00:00')")
    con.execute(statement)
    con.execute(statement)
    assert con.execute("SELECT count(*) FROM facts").fetchone()[0] == 2
    con.execute("UPDATE staging SET Last_Updated_At = '2024-05-12 11:00:00'")
    con.execute(statement)
    assert con.execute("SELECT count(*) FROM facts").fetchone()[0] == 4


def test_relational_load_from_the_command_line(spark, data_dir, monkeypatch):
    """The load reads its checkpoint from the warehouse and stages only newer facts."""
    folder, staged = os.path.join(data_dir, "sf0.001"), []
    newest = read_table(spark, folder, "events_etl").agg(F.max(F.unix_micros("Last_Updated_At"))).first()[0]
    monkeypatch.setattr(jdbc.RelationalFacts, "checkpoint_micros", lambda self: newest)
    monkeypatch.setattr(jdbc.RelationalFacts, "append", lambda self, rows: staged.append((self, rows.collect())))
    # The address and the user are made up for the test.
    assert cli.main(["load", "--tracking-path", os.path.join(folder, "tracking.parquet"), "--job-path",
                     os.path.join(folder, "job.parquet"), "--facts-url", "jdbc:example://warehouse/db",
                     "--facts-option", "user=u", "--facts-table", "facts"]) == 0
    (target, rows), = staged
    assert (target.table, target.staging, target.conn.as_options()["user"]) == ("facts", "facts_staging", "u")
    assert len(rows) == loads.incremental_load_job(spark, folder).count() > 0


def test_sql_over_frames(spark, sf001):
    job = read_table(spark, sf001, "job")
    out = sql_over(spark, "SELECT count(*) AS n FROM {job} WHERE company_id IS NOT NULL", job=job)
    assert out.first().n == job.where(F.col("company_id").isNotNull()).count()


def test_command_line_load_twice(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    facts_dir = str(tmp_path / "facts")
    args = ["load", "--tracking-path", os.path.join(folder, "tracking.parquet"),
            "--job-path", os.path.join(folder, "job.parquet"), "--facts", facts_dir,
            "--adopt", os.path.join(folder, "events_etl.parquet")]
    assert cli.main(args) == 0
    facts = FactTable(spark, facts_dir)
    after_first = facts.read().count()
    assert cli.main(args) == 0
    assert facts.read().count() == after_first
    manifest = sorted(os.listdir(os.path.join(facts_dir, "_manifests")))
    assert json.loads(open(os.path.join(facts_dir, "_manifests", manifest[-1])).read())["loads"]
