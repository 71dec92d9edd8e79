"""Streams, loads and parsers on input in unusual order, layout or form."""

import os

from pyspark.sql import functions as F
from adfunnel.operators.synthetic import numbered_pool
from adfunnel.plans import funnel, streams
from adfunnel.sources.facttable import ManifestTable


def test_no_event_is_late_and_folders_are_streamed(spark, odd, tmp_path):
    """Files in an order far from time order, in a folder as Spark writes it, lose no event."""
    log = spark.read.parquet(os.path.join(odd, "tracking.parquet"))
    log.repartition(4, "id").write.parquet(str(tmp_path / "tracking.parquet"))
    out = streams.stream_dedupe_tracking(spark, str(tmp_path))
    assert out.count() == log.select("create_time").distinct().count()


def test_fractional_bids_are_summed_exactly(spark, odd, tmp_path):
    log = spark.read.parquet(os.path.join(odd, "tracking.parquet")).where(
        "custom_track = 'click' and job_id is not null and ts like '2024-05-%'").limit(1)
    log.withColumn("bid", F.lit(4.05)).write.parquet(str(tmp_path / "tracking.parquet"))
    rows = funnel.hourly_funnel(spark, str(tmp_path)).collect()
    assert [(r.spend_hour, r.bid_set) for r in rows] == [(4.05, 4.05)]


def test_pool_over_many_partitions_is_numbered_without_gaps(spark):
    values = spark.range(0, 50_000, 1, 8).select((F.col("id") % 20_000).alias("v"))
    numbered, size = numbered_pool(values, "v")
    assert size == 50_000
    assert sorted(r.idx for r in numbered.collect()) == list(range(50_000))


def test_entries_committed_while_others_are_merged_stay(spark, tmp_path):
    table = ManifestTable(spark, str(tmp_path / "t"), spark.range(1).schema)
    table.write_load(spark.range(3), "a")
    read = list(table.loads())
    table.write_load(spark.range(3, 5), "b")
    table.replace(spark.range(1), "merged", read=read)
    assert sorted(r.id for r in table.read().collect()) == [0, 3, 4]
