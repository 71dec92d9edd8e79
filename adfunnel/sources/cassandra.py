"""The tracking log in Cassandra, through the Spark Cassandra connector.

The connector is not bundled; it must be on the session's classpath. Filters
on clustering columns and column selections are pushed to Cassandra by the
connector, so the load's time bound and projection apply at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def connection_conf(host: str, port: int = 9042, user: str | None = None,
                    password: str | None = None) -> dict[str, str]:
    """Session settings for the connector, to pass to ``SparkSession.builder.config``."""
    conf = {"spark.cassandra.connection.host": host, "spark.cassandra.connection.port": str(port)}
    if user is not None:
        conf["spark.cassandra.auth.username"] = user
    if password is not None:
        conf["spark.cassandra.auth.password"] = password
    return conf


def read_log(spark: SparkSession, keyspace: str, table: str = "tracking") -> DataFrame:
    """The whole event log as a DataFrame."""
    return spark.read.format(CASSANDRA_FORMAT).options(keyspace=keyspace, table=table).load()


def append_events(df: DataFrame, keyspace: str, table: str = "tracking") -> None:
    """Bulk-append events to the log (one write, not one insert per row)."""
    df.write.format(CASSANDRA_FORMAT).options(keyspace=keyspace, table=table).mode("append").save()
