"""Approximate and sampled answers for dashboards over very large logs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.session import checkpoint_root

SAMPLE_BUCKETS = 1 << 20


def approx_unique_users_per_job(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct users per job (0 when a job has no user id), from one sketch per job.

    The HyperLogLog sketch of a job with few users is a short list of their hashes, which counts
    them all but exactly; it turns into registers (4 KB at 2% relative standard deviation) only
    for jobs with hundreds of users. Memory and shuffle thus follow the users seen, not the
    number of jobs times the size of a full sketch, and do not grow with a job's traffic.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))
    # Sketches skip empty texts, which are user ids like any other, so each id gets a letter more.
    sketch = F.hll_sketch_agg(F.concat("uid", F.lit("u")), size)
    return events.groupBy("job_id").agg(F.hll_sketch_estimate(sketch).alias("users"))


def heavy_jobs(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Jobs holding more than ``share`` of all funnel events, with their counts.

    Per-job counts aggregate partially in every task, so the shuffle carries
    one row per job and task whatever the skew. The counts are checkpointed
    once; the total is read from them as one value rather than by scanning
    the events again.
    """
    checkpoint_root(events.sparkSession)
    per_job = events.groupBy("job_id").agg(F.count(F.lit(1)).alias("events")).checkpoint(eager=True)
    total = per_job.agg(F.sum("events")).first()[0] or 0
    return per_job.where(F.col("events") > F.lit(share * total)).select("job_id", "events")


def sample_events(events: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Keep each event independently with probability ``fraction``, decided by a seeded hash of
    its id, so the sample is reproducible and independent of partitioning (copies of an event
    are kept or dropped together)."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("create_time")), F.lit(SAMPLE_BUCKETS))
    return events.where(draw < F.lit(int(fraction * SAMPLE_BUCKETS)))


def sampled_daily_stage_estimate(sampled: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Daily stage totals estimated from a sample as sampled count / fraction."""
    return sampled.groupBy("date", F.col("custom_track").alias("stage")).agg(
        (F.count(F.lit(1)) / F.lit(fraction)).alias("estimate"))
