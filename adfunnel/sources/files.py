"""CSV files: the warehouse export and other text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adfunnel.schemas import EXPORT_SCHEMA


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A CSV with a header line; every column is text unless ``schema`` says otherwise, and an
    empty field is NULL. No schema inference, so reading never scans the data twice."""
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The warehouse's 28-column text export."""
    return read_csv(spark, path, EXPORT_SCHEMA)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV folder with a header line; NULL is written as an empty field and text
    keeps its leading and trailing spaces (Spark's writer trims them by default)."""
    (df.write.option("header", True).option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
