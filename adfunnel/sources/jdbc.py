"""Relational warehouse access over JDBC.

Reads can be split across tasks by a numeric column; aggregates such as the
checkpoint maximum are pushed into the database as a query. A load goes
through a staging table, from which one ``INSERT ... SELECT`` statement moves it
into the fact table, so a failed write leaves only the staging table. The
database's driver must be on the class path of the Spark driver and executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators.mart import MEASURES as MART_MEASURES
from adfunnel.operators.mart import changed_dates, daily_results
from adfunnel.schemas import FACT_COLUMN_NAMES


@dataclass
class JdbcOptions:
    """Connection options passed by the caller; nothing is hard-coded."""
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def as_options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.extra}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def read_table(spark: SparkSession, conn: JdbcOptions, table: str, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None, partitions: int | None = None,
               fetch_size: int = 10000) -> DataFrame:
    """A whole table, read in ``partitions`` parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").options(**conn.as_options()).option("dbtable", table) \
        .option("fetchsize", fetch_size)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load()


def read_query(spark: SparkSession, conn: JdbcOptions, query: str) -> DataFrame:
    """Have the database run ``query`` and read its result."""
    return spark.read.format("jdbc").options(**conn.as_options()).option("query", query).load()


def job_dimension(spark: SparkSession, conn: JdbcOptions) -> DataFrame:
    """The four job columns the funnel needs, selected by the database."""
    return read_query(spark, conn, "SELECT id, company_id, group_id, campaign_id FROM job")


def checkpoint_query(table: str = "events_etl") -> str:
    """The warehouse checkpoint computed by the database (Spark does not push ``max`` itself)."""
    return f"SELECT max(Last_Updated_At) AS sink_high_water FROM {table}"


def append_statement(table: str, staging: str, columns: list[str] = FACT_COLUMN_NAMES) -> str:
    """Moves a staged load into the fact table, unless that holds it or a newer one already."""
    names = ", ".join(columns)
    return (f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} WHERE NOT EXISTS "
            f"(SELECT 1 FROM {table} WHERE Last_Updated_At >= (SELECT max(Last_Updated_At) FROM {staging}))")


@dataclass
class RelationalFacts:
    """The hourly fact table in a relational database; ``staging`` is a table there that each load
    replaces."""
    spark: SparkSession
    conn: JdbcOptions
    table: str = "events_etl"
    staging: str = "events_etl_staging"

    def checkpoint_micros(self) -> int | None:
        """The newest ``Last_Updated_At``, computed by the database."""
        newest = read_query(self.spark, self.conn, checkpoint_query(self.table))
        return newest.select(F.unix_micros(F.col("sink_high_water").cast("timestamp"))).first()[0]

    def append(self, rows: DataFrame) -> None:
        """Stage ``rows`` in parallel, then add them to the fact table in one statement."""
        (rows.write.format("jdbc").options(**self.conn.as_options()).option("dbtable", self.staging)
         .option("truncate", True).mode("overwrite").save())
        self.execute(append_statement(self.table, self.staging))

    def execute(self, statement: str) -> None:
        """Run one statement in the database."""
        run_together(self.spark, self.conn, [statement])


def run_together(spark: SparkSession, conn: JdbcOptions, statements: list[str]) -> None:
    """Run ``statements`` in the database in one transaction: all take effect, or none."""
    jvm = spark.sparkContext._jvm
    properties = jvm.java.util.Properties()
    for name, value in conn.as_options().items():
        if name not in ("url", "driver"):
            properties.setProperty(name, str(value))
    connection = jvm.java.sql.DriverManager.getConnection(conn.url, properties)
    try:
        connection.setAutoCommit(False)
        for statement in statements:
            connection.createStatement().executeUpdate(statement)
        connection.commit()
    finally:
        connection.close()


#: Tables of the reporting mart and their columns.
MART_TABLES = {
    "mart_results": ["date", "job_id", "publisher_id", *MART_MEASURES, "spend"],
    "mart_job": ["job_id", "job_title", "company_id"],
    "mart_company": ["company_id", "company_name"],
    "mart_publisher": ["publisher_id", "publisher_name"],
    "mart_checkpoint": ["loaded_until"]}


def swap_statements() -> list[str]:
    """Move a staged refresh into the mart: the dates it holds replace the mart's, and the dimensions
    and the checkpoint replace theirs. Running them again changes nothing."""
    out = []
    for table, columns in MART_TABLES.items():
        names = ", ".join(columns)
        old = f" WHERE date IN (SELECT date FROM {table}_staging)" if table == "mart_results" else ""
        out += [f"DELETE FROM {table}{old}", f"INSERT INTO {table} ({names}) SELECT {names} FROM {table}_staging"]
    return out


@dataclass
class ReportingMart:
    """Daily results and one table per dimension in a relational database."""
    spark: SparkSession
    conn: JdbcOptions

    def refresh(self, facts: DataFrame, names: dict[str, DataFrame]) -> None:
        """Bring the mart up to date with the hourly ``facts`` and the dimensions in ``names``.

        Only dates with facts stamped after the mart's checkpoint are computed, each as a whole, so it
        doesn't matter in how many steps they came. All tables are staged first and then change in one
        transaction: a refresh that fails or is repeated neither loses nor doubles rows.
        """
        query = "SELECT max(loaded_until) AS loaded_until FROM mart_checkpoint"
        until = read_query(self.spark, self.conn, query).first()[0]
        staged = {"mart_results": daily_results(changed_dates(facts, until)),
                  **{f"mart_{name}": rows for name, rows in names.items()},
                  "mart_checkpoint": facts.agg(F.max("Last_Updated_At").alias("loaded_until"))}
        for table, rows in staged.items():
            (rows.select(*MART_TABLES[table]).write.format("jdbc").options(**self.conn.as_options())
             .option("dbtable", f"{table}_staging").option("truncate", True).mode("overwrite").save())
        run_together(self.spark, self.conn, swap_statements())
