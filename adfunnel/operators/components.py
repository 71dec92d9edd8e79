"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links``, whose
    first two columns are the ends of each link.

    Links are rewired towards smaller nodes in rounds: first each node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are. The number of links never grows,
    and in the end every node is linked to its component's smallest node. Each round is written to
    the shared work folder; only a count and a checksum of the links reach the driver. Links with a
    NULL end are ignored; links of a node to itself give it a component of its own.
    """
    spark = links.sparkSession
    a, b = links.columns[:2]
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()

    def rewired(df: DataFrame, larger: bool) -> DataFrame:
        """Each node with its neighbours (all of them, or the smaller ones), the chosen ones linked
        to the smallest."""
        near = df.union(df.select("low", "high").toDF("high", "low")) if larger else df
        near = near.select(F.col("high").alias("node"), F.col("low").alias("near"))
        least = near.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        moved = near.join(least, "node")
        if larger:
            moved = moved.where("near > node").select("near", "least")
        else:
            moved = moved.select(F.when(F.col("near") == F.col("least"), F.col("node"))
                                 .otherwise(F.col("near")).alias("near"), "least")
        return moved.toDF("high", "low").where("high > low").distinct()

    def saved(df: DataFrame) -> tuple[DataFrame, tuple]:
        path = work_dir(spark, "components")
        df.write.parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
        return df, tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    current, mark = saved(ends.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    while mark[0]:
        following, new_mark = saved(rewired(rewired(current, larger=True), larger=False))
        current, settled, mark = following, new_mark == mark, new_mark
        if settled:
            break
    inner = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    nodes = ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
    return nodes.join(inner, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
