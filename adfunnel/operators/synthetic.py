"""Reproducible synthetic tracking events of any size, drawn from the dimensions.

Every random choice is a hash of (seed, column, row number), so the same seed
gives the same rows however the work is partitioned, and no driver-side
generator is involved. Each dimension pool is sorted and numbered once
(distributed), and a row picks its member by ``hash mod pool size`` through an
equi-join on that number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.timeparse import UUID_EPOCH_OFFSET_TICKS, utc_text
from adfunnel.session import checkpoint_root

# Stage weights of simulated traffic, in percent (click, conversion, qualified, unqualified).
STAGE_WEIGHTS = (("click", 70), ("conversion", 10), ("qualified", 10), ("unqualified", 10))
TICKS_PER_SECOND = 10_000_000


def draw(seed: int, tag: str, row: str = "row") -> Column:
    """A non-negative 62-bit hash of (seed, tag, row number)."""
    return F.xxhash64(F.lit(seed), F.lit(tag), F.col(row)).bitwiseAND(F.lit((1 << 62) - 1))


def numbered_pool(values: DataFrame, value_col: str) -> tuple[DataFrame, int]:
    """Number a pool's members 0..size-1 in value order (duplicates stay), distributed.

    Rows are range-sorted by value, each partition's size is counted, and a
    member's number is its partition's offset plus its position inside it; only
    the per-partition counts (one row per partition) reach the driver.
    """
    ordered = values.select(F.col(value_col).alias("value")).orderBy(
        F.col("value").asc_nulls_first())
    checkpoint_root(values.sparkSession)
    tagged = ordered.withColumn("part", F.spark_partition_id()).withColumn(
        "mid", F.monotonically_increasing_id()).checkpoint()  # counts and numbers see one sort
    counts = sorted((int(r[0]), int(r[1])) for r in
                    tagged.groupBy("part").agg(F.count(F.lit(1))).collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    spark = values.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "part int, offset long")
    numbered = tagged.join(F.broadcast(offset_df), "part").select(
        (F.col("offset") + F.col("mid") - F.shiftleft(F.col("part").cast("long"), 33)).alias("idx"),
        "value")
    return numbered, total


def _pick(rows: DataFrame, pool: DataFrame, size: int, seed: int, name: str) -> DataFrame:
    idx = F.pmod(draw(seed, name), F.lit(size))
    keyed = rows.withColumn(f"{name}_idx", idx)
    return keyed.join(pool.withColumnRenamed("idx", f"{name}_idx").withColumnRenamed("value", name),
                      f"{name}_idx", "left").drop(f"{name}_idx")


def _hex(c: Column, width: int) -> Column:
    return F.lpad(F.lower(F.hex(c)), width, "0")


def uuid_v1_text(ticks: Column, clock_seq: Column, node: Column) -> Column:
    """Canonical version-1 UUID text for a 60-bit tick count, a 14-bit clock sequence and a
    48-bit node."""
    time_low = ticks.bitwiseAND(F.lit(0xFFFFFFFF))
    time_mid = F.shiftright(ticks, 32).bitwiseAND(F.lit(0xFFFF))
    time_hi = F.shiftright(ticks, 48).bitwiseAND(F.lit(0x0FFF)).bitwiseOR(F.lit(0x1000))
    seq = clock_seq.bitwiseAND(F.lit(0x3FFF)).bitwiseOR(F.lit(0x8000))
    return F.concat_ws("-", _hex(time_low, 8), _hex(time_mid, 4), _hex(time_hi, 4), _hex(seq, 4),
                       _hex(node.bitwiseAND(F.lit((1 << 48) - 1)), 12))


def synthesize_events(spark: SparkSession, job: DataFrame, master_publisher: DataFrame, n: int,
                      seed: int, start: dt.datetime, span_seconds: int = 86400,
                      partitions: int | None = None) -> DataFrame:
    """``n`` events with ids, times, stages and bids drawn from the job and publisher pools."""
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    start_s = int(start.timestamp())
    rows = spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "row")

    jobs_pool, jobs_n = numbered_pool(job, "id")
    campaigns, campaigns_n = numbered_pool(job, "campaign_id")
    groups, groups_n = numbered_pool(job.where(F.col("group_id").isNotNull()), "group_id")
    publishers, publishers_n = numbered_pool(
        master_publisher.where(F.col("id").isNotNull()).select("id").distinct(), "id")
    for name, size in (("job", jobs_n), ("campaign", campaigns_n), ("publisher", publishers_n)):
        if size == 0:
            raise ValueError(f"the {name} pool is empty")

    second = F.lit(start_s) + F.pmod(draw(seed, "ts"), F.lit(span_seconds))
    sub = F.pmod(draw(seed, "sub"), F.lit(TICKS_PER_SECOND))
    ticks = second * F.lit(TICKS_PER_SECOND) + sub + F.lit(UUID_EPOCH_OFFSET_TICKS)
    bucket = F.pmod(draw(seed, "stage"), F.lit(100))
    stage = None
    upper = 0
    for name, weight in STAGE_WEIGHTS:
        upper += weight
        stage = (F.when(bucket < upper, F.lit(name)) if stage is None
                 else stage.when(bucket < upper, F.lit(name)))
    tz = spark.conf.get("spark.sql.session.timeZone")
    base = rows.select(
        "row",
        uuid_v1_text(ticks, draw(seed, "clock"), F.col("row")).alias("create_time"),
        F.pmod(draw(seed, "bid"), F.lit(2)).cast("int").alias("bid"),
        stage.alias("custom_track"),
        utc_text(F.timestamp_seconds(second), "yyyy-MM-dd HH:mm:ss", tz).alias("ts"))
    out = _pick(base, jobs_pool, jobs_n, seed, "job")
    out = _pick(out, campaigns, campaigns_n, seed, "campaign")
    if groups_n:
        out = _pick(out, groups, groups_n, seed, "group")
    else:
        out = out.withColumn("group", F.lit(None).cast("long"))
    out = _pick(out, publishers, publishers_n, seed, "publisher")
    return out.select("create_time", "bid", F.col("campaign").cast("long").alias("campaign_id"),
                      "custom_track", F.col("group").cast("long").alias("group_id"),
                      F.col("job").cast("long").alias("job_id"),
                      F.col("publisher").cast("long").alias("publisher_id"), "ts")
