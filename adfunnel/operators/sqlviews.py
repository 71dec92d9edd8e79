"""Naming DataFrames for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Run SQL that names DataFrames as ``{name}`` placeholders, without global temp views."""
    return spark.sql(text, **frames)
