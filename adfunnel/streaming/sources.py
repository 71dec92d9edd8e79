"""Streaming reads of the funnel's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` in ``folder`` in arrival order: every file whose name starts with the
    table's and ends in ``.parquet``, and all files in folders so named, as Spark writes tables."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def stream_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                 **options: str) -> DataFrame:
    """Stream a Kafka topic (needs Spark's Kafka connector on the classpath); the rows have the
    same shape as a topic folder's."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).options(**options)
            .load())
