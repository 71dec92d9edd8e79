"""A copy group holding a third of the rows, and one job holding most events."""

import uuid

from pyspark.sql import functions as F

from adfunnel.operators import events as ev
from adfunnel.operators import funnel, reports
from adfunnel.schemas import TRACKING_SCHEMA


def _row(names, **values):
    row = dict.fromkeys(names)
    row.update(values)
    return tuple(row[n] for n in names)


def hot_log(spark, n_other=2000):
    names = TRACKING_SCHEMA.fieldNames()
    # Made-up events for the test: one event re-delivered n_other // 2 times, and a hot job.
    hot_id = str(uuid.uuid1(node=1, clock_seq=1))
    hot = [_row(names, create_time=hot_id, ts="2024-05-02 10:15:00", job_id=7, custom_track="click",
                bid=1, publisher_id=3, campaign_id=4, group_id=5)] * (n_other // 2)
    others = [_row(names, create_time=str(uuid.uuid1(node=i + 2, clock_seq=i % 16000)),
                   ts=f"2024-05-02 {i % 24:02d}:{i % 60:02d}:00", job_id=7 if i % 4 else i % 50,
                   custom_track=("click", "conversion", "qualified", "unqualified")[i % 4],
                   bid=i % 3, publisher_id=3, campaign_id=4, group_id=5)
              for i in range(n_other)]
    return spark.createDataFrame(hot + others, TRACKING_SCHEMA).repartition(8)


def test_copy_group_counts_once(spark):
    log = hot_log(spark)
    events = ev.funnel_events(log)
    assert events.count() == 2001
    total = funnel.hourly_funnel(events).agg(F.sum("click")).first()[0]
    assert total == 1 + sum(1 for i in range(2000) if i % 4 == 0)


def test_hot_job_totals_are_exact(spark):
    events = ev.funnel_events(hot_log(spark))
    per_job = {r.job_id: r.clicks for r in reports.daily_job_funnel(events).collect()}
    want = 1 + sum(1 for i in range(2000) if i % 4 == 0 and i % 4)
    assert per_job[7] == want


def test_copies_collapse_before_the_shuffle(spark):
    events = ev.funnel_events(hot_log(spark))
    plan = events._jdf.queryExecution().executedPlan().toString()
    dedupe_shuffle = plan.find("Exchange hashpartitioning(")
    assert dedupe_shuffle > 0
    assert "create_time" in plan[dedupe_shuffle:plan.find("\n", dedupe_shuffle)]
    below = plan[dedupe_shuffle + 1:]
    below = below[:below.find("Exchange")]
    assert "HashAggregate" in below, "no map-side aggregate below the de-duplication shuffle"
