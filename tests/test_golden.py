"""Hand-worked rows pin the load's rules: NULL stages, NULL bids as 0, NULL ids merging with 0,
unknown jobs, stage case, the stamp and the strict checkpoint."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from adfunnel.operators import dimensions
from adfunnel.operators import events as ev
from adfunnel.plans import loads
from adfunnel.schemas import TRACKING_SCHEMA
from adfunnel.session import work_dir
from adfunnel.sources.facttable import FactTable

# Made-up events for the test: (ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id).
EVENTS = [
    ("2024-01-01 09:00:00", 1, "click", 1, 100, 10, 7),
    ("2024-01-01 09:20:00", 1, "click", None, 100, 10, 7),
    ("2024-01-01 09:30:00", 1, "conversion", 5, 100, 10, 7),
    ("2024-01-01 09:59:59", 1, "click", 1, 100, 10, 7),
    ("2024-01-01 10:00:00", 1, "click", 2, 100, 10, 7),
    ("2024-01-01 10:05:00", 2, "qualified", None, 200, None, None),
    ("2024-01-01 10:06:00", 2, "qualified", None, 200, 0, 0),
    ("2024-01-01 10:07:00", 2, "unqualified", None, 200, None, None),
    ("2024-01-02 00:00:00", 3, "conversion", None, 300, 30, 7),
    ("2024-01-02 00:05:00", 1, "Click", 9, 100, 10, 7),
    ("2024-01-02 00:10:00", 1, "view", 9, 100, 10, 7),
    ("2024-01-02 00:20:00", None, "click", 9, 100, 10, 7),
    ("1998-01-01 23:59:59", 1, "click", 9, 100, 10, 7),
    (None, 1, "click", 9, 100, 10, 7),
    ("2024-02-30 10:00:00", 1, "click", 9, 100, 10, 7),
]
JOBS = [(1, 501, 99, 999), (2, 502, None, 998)]


def tracking_df(spark):
    names = [f.name for f in TRACKING_SCHEMA.fields]
    rows = []
    for i, (ts, job, track, bid, campaign, group, publisher) in enumerate(EVENTS):
        values = dict.fromkeys(names)
        values.update(create_time=str(uuid.uuid1(node=i, clock_seq=i)), ts=ts, job_id=job,
                      custom_track=track, bid=bid, campaign_id=campaign, group_id=group,
                      publisher_id=publisher)
        rows.append(tuple(values[n] for n in names))
    # Every event is delivered twice: copies must count once.
    return spark.createDataFrame(rows + rows, TRACKING_SCHEMA)


def job_df(spark):
    return spark.createDataFrame(JOBS, "id long, company_id long, group_id long, campaign_id long")


EXPECTED = {
    (1, dt.date(2024, 1, 1), 9, 7, 501, 100, 10, None, None, 1, 3, 0.67, 2.0),
    (1, dt.date(2024, 1, 1), 10, 7, 501, 100, 10, None, None, None, 1, 2.0, 2.0),
    (2, dt.date(2024, 1, 1), 10, 0, 502, 200, 0, 1, 2, None, None, None, None),
    (3, dt.date(2024, 1, 2), 0, 7, None, 300, 30, None, None, 1, None, None, None),
}


def test_first_load_matches_hand_worked_rows(spark):
    facts = FactTable(spark, work_dir(spark, "golden"))
    result = loads.incremental_load(tracking_df(spark), job_df(spark), facts)
    rows = result.rows.collect()
    got = {tuple(r)[:13] for r in rows}
    assert got == EXPECTED
    stamps = {r.Last_Updated_At for r in rows}
    assert stamps == {dt.datetime(2024, 1, 2, 0, 10, 0)}
    assert {r.sources for r in rows} == {"Cassandra"}
    rejected = {r.ts for r in result.rejected.collect()}
    assert rejected == {"2024-02-30 10:00:00"}
    written = loads.rejects_table(facts).read_load(result.load_id).collect()
    assert {r.ts for r in written} == {"2024-02-30 10:00:00"}


def test_second_load_adds_nothing(spark):
    facts = FactTable(spark, work_dir(spark, "golden-twice"))
    first = loads.incremental_load(tracking_df(spark), job_df(spark), facts)
    assert first.stamp_micros is not None
    second = loads.incremental_load(tracking_df(spark), job_df(spark), facts)
    assert second.stamp_micros is None
    assert second.rows.count() == 0
    assert facts.read().count() == 4


def test_nullable_merge_keeps_null_ids_apart(spark):
    from adfunnel.operators import warehouse as wh
    events = ev.clean_events(tracking_df(spark), ev.FUNNEL_COLUMNS, stages_only=True,
                             where=wh.in_slice(wh.default_checkpoint(), None))
    rows = dimensions.nullable_stage_rows(events).collect()
    assert len(rows) == 6
    first = [r for r in rows if r.job_id == 1 and r.hour == 9][0]
    assert first.bid_set == 1.0 and first.click == 3 and first.conversion == 1
    job2 = [r for r in rows if r.job_id == 2]
    assert len(job2) == 3


def test_nullable_rows_skip_missing_bids(spark):
    """Only click bids count, and a key with a NULL id keeps a row for each stage."""
    day = dt.date(2024, 5, 2)
    made_up = [(1, day, 9, 5, 6, 7, stage, bid) for stage, bid in (
        ("click", 1), ("click", 2), ("click", None), ("qualified", 50), ("conversion", None))]
    made_up += [(1, day, 10, 5, 6, 7, "click", None), (1, day, 11, 5, 6, 7, "unqualified", 9)]
    made_up += [(1, day, 9, None, 6, 7, stage, bid) for stage, bid in (("click", 3), ("click", 4), ("qualified", 8))]
    events = spark.createDataFrame(made_up, "job_id long, date date, hour int, publisher_id long, campaign_id long, "
                                            "group_id long, custom_track string, bid int")
    found = dimensions.nullable_stage_rows(events).drop("job_id", "date", "campaign_id", "group_id").collect()
    assert {tuple(r) for r in found} == {
        (9, 5, None, 1, 1, 3, 1.5, 3.0), (10, 5, None, None, None, 1, None, None), (11, 5, 1, None, None, None, None, None),
        (9, None, None, None, None, 2, 3.5, 7.0), (9, None, None, 1, None, None, None, None)}
    assert len(found) == 5


def test_merge_by_joins_equals_one_pass(spark):
    from adfunnel.operators import funnel
    events = ev.funnel_events(tracking_df(spark))
    one_pass = funnel.hourly_funnel(events)
    joined = funnel.hourly_funnel_by_joins(events)
    assert one_pass.exceptAll(joined).count() == 0
    assert joined.exceptAll(one_pass).count() == 0


def test_stage_filter_is_exact(spark):
    events = ev.funnel_events(tracking_df(spark))
    assert events.where(F.col("custom_track") == "Click").count() == 0
    assert events.count() == 10


def test_step_by_step_operators_agree_with_one_pass(spark):
    from adfunnel.operators import funnel
    from adfunnel.operators import warehouse as wh
    log = tracking_df(spark)
    stepwise = ev.filter_has_job(ev.project_events(log, ["create_time", "ts", *ev.FUNNEL_COLUMNS]))
    stepwise = ev.with_event_time(stepwise).where(F.col("event_time").isNotNull())
    stepwise = ev.distinct_events(stepwise.drop("ts"))
    per_stage = []
    for stage in ev.STAGES:
        rows = ev.fill_ids(ev.filter_stage(stepwise, [stage]))
        if stage == "click":
            rows = ev.fill_click_bids(rows)
        per_stage.append(funnel.stage_aggregate(rows, stage))
    merged = funnel.merge_stage_metrics(per_stage)
    one_pass = funnel.hourly_funnel(ev.funnel_events(log))
    assert merged.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(merged).count() == 0
    assert ev.dedupe_log(log).count() == len(EVENTS)
    assert wh.has_stage_event is not None
