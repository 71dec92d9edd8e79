"""Replayable micro-batch sinks built on manifest tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from adfunnel.sources.facttable import ManifestTable


def batch_entry(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


class ChangelogSink:
    """Rows emitted per micro-batch, kept with their batch id; a replayed batch replaces itself.

    ``latest(keys)`` folds the changelog into the newest emitted row per key,
    which is the final table of an update-mode aggregation.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.schema = StructType([*schema.fields, StructField("batch_id", LongType())])
        self.table = ManifestTable(spark, root, self.schema)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write_load(batch.withColumn("batch_id", F.lit(batch_id).cast("long")),
                              batch_entry(batch_id))

    def read(self) -> DataFrame:
        return self.table.read()

    def latest(self, keys: list[str]) -> DataFrame:
        """The newest emitted row of each key."""
        return self._fold(self.read(), keys).drop("batch_id")

    def _fold(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        values = [f.name for f in self.schema.fields if f.name not in keys]
        folded = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
        return folded.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])

    def fold(self, keys: list[str], most: int = 100) -> None:
        """Put the entries of ``most`` batches together, keeping the newest row per key. Rows keep their
        batch id, so batches committed later still win."""
        self.table.fold("batch", lambda rows: self._fold(rows, keys), most)
