"""Approximate jobs stay within their stated error against exact answers."""

import math
import os

from adfunnel.operators import estimates
from adfunnel.sources.tables import read_table


def test_user_sketches_stay_small_for_jobs_with_few_users(spark):
    """One of the two users of job 0 has an empty id, and job -1 has no users."""
    made = spark.range(20_000).selectExpr("id div 2 as job_id", "if(id = 0, '', concat('u', id)) as uid")
    made = made.union(spark.sql("select -1L, cast(null as string)"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = estimates.approx_unique_users_per_job(made)
        assert {r.job_id: r.users for r in found.collect()} == {-1: 0} | dict.fromkeys(range(10_000), 2)
        step = found._jdf.queryExecution().executedPlan()
        while step.nodeName() != "Exchange":
            step = step.children().apply(0)
        assert step.metrics().apply("dataSize").value() < 10_001 * 200
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_sample_is_independent_of_partitioning(spark, sf001):
    t = read_table(spark, sf001, "tracking")
    a = estimates.sample_events(t.repartition(3)).select("create_time")
    b = estimates.sample_events(t.repartition(7)).select("create_time")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
