"""Keyed messages written to and read from a Kafka topic, or any other store Spark can write.

Messages are rows of ``key`` and ``value``. Publishing the same rows again adds copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish(messages: DataFrame, store: str = "kafka", **options: str) -> None:
    """Append messages to a topic, by default with the options ``kafka.bootstrap.servers`` and
    ``topic``; ``store="parquet"`` and ``path`` write them to a folder."""
    messages.write.format(store).mode("append").options(**options).save()


def read_topic(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """All messages of a Kafka topic as a bounded batch (needs Spark's Kafka connector)."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .option("startingOffsets", "earliest").option("endingOffsets", "latest").options(**options).load())
