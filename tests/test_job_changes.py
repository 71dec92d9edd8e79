"""Job history, billing and recommendations on small made-up tables."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from adfunnel.operators.jobchanges import click_billing, job_versions
from adfunnel.operators.moves import totals_until
from adfunnel.operators.similar import similar_jobs
from adfunnel.schemas import JOB_CHANGES_SCHEMA
from adfunnel.session import work_dir
from adfunnel.sources.history import merge_changes
from adfunnel.streaming import jobs
from adfunnel.streaming.sinks import ChangelogSink

DRAIN = {"availableNow": True}


def _at(day, hour=0, month=5):
    return dt.datetime(2024, month, day, hour)


@pytest.fixture(scope="module")
def changes():
    """Random changes of a few jobs, many at the same time, some repeated."""
    rng = random.Random(1)
    made = [(i, rng.randint(1, 6), rng.choice(["insert", "update", "update", "delete"]), _at(rng.randint(1, 12)),
             rng.choice([1, 2, None]), None, 7, rng.choice(["open", "closed", None])) for i in range(120)]
    return made + made[::9]


def test_history_does_not_depend_on_the_landing_order(spark, changes):
    expected = None
    for seed, steps in ((0, 1), (1, 3)):
        rows, root = random.Random(seed).sample(changes, len(changes)), work_dir(spark, "history")
        for step in range(steps):
            history = merge_changes(spark.createDataFrame(rows[step::steps], JOB_CHANGES_SCHEMA), root)
        history = merge_changes(spark.createDataFrame(rows[:20], JOB_CHANGES_SCHEMA), root)  # a step repeated
        found = sorted(map(str, history.collect()))
        expected = expected or found
        assert found == expected and len(found) > 20


def test_versions_of_one_job(spark):
    rows = [(1, 5, "insert", _at(1), 1, None, 7, "open"), (4, 5, "update", _at(4), 1, None, 7, "open"),
            (2, 5, "update", _at(2), 1, None, 7, "open"), (3, 5, "update", _at(3), 1, None, 8, "open"),
            (6, 5, "delete", _at(6), 1, None, 7, "open"), (7, 5, "delete", _at(7), 1, None, 7, "open"),
            (9, 5, "update", _at(8), None, None, 7, "open"), (8, 5, "delete", _at(8), 1, None, 7, "open")]
    found = job_versions(spark.createDataFrame(rows, JOB_CHANGES_SCHEMA)).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.company_id, r.campaign_id) for r in found] == [
        (1, 3, 1, 7), (3, 4, 1, 8), (4, 6, 1, 7), (8, None, None, 7)]


def test_billing_finds_old_changes_and_repeated_clicks(spark):
    old = dt.datetime(2023, 1, 1)
    changes = [(1, 5, "insert", old, 1, None, 7, "open"), (2, 5, "update", _at(20, 12), 1, None, 7, "closed"),
               (3, 6, "insert", old, None, None, 7, "open"), (4, 6, "delete", _at(3), 2, None, 7, "open")]
    clicks = [(5, "a", _at(10, 23), 3), (5, "a", _at(11, 1), 3), (5, "a", _at(12, 0), 2), (5, "a", _at(12, 23), 9),
              (5, None, _at(12, 1), 1), (5, None, _at(12, 1), 1), (5, "b", _at(20, 11), None), (5, "b", _at(20, 12), 5),
              (5, "b", _at(21, 13), 5), (6, "a", _at(2), 4), (6, "a", _at(4), 4), (9, "a", _at(4), 4)]
    rows = [(f"e{i:03}", job, uid, time, bid, time.date()) for i, (job, uid, time, bid) in enumerate(clicks)]
    events = spark.createDataFrame(rows, "create_time string, job_id long, uid string, event_time timestamp, bid int, date date")
    found = click_billing(events, spark.createDataFrame(changes, JOB_CHANGES_SCHEMA)).collect()
    assert {(r[0], r[1].day): tuple(r[2:]) for r in found} == {
        (1, 10): (1, 0, 0, 1, 3.0), (1, 11): (1, 0, 1, 0, 0.0), (1, 12): (4, 0, 2, 2, 2.0), (1, 20): (2, 1, 0, 1, 0.0),
        (1, 21): (1, 1, 0, 0, 0.0), (None, 2): (1, 0, 0, 1, 4.0), (2, 4): (1, 1, 0, 0, 0.0), (None, 4): (1, 1, 0, 0, 0.0)}


def test_totals_until_equal_a_plain_count(spark):
    """Several points and events in one second, days without either, and rows without a job or a time."""
    rng, day = random.Random(2), 86_400
    start = int(dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc).timestamp())
    times = [start + rng.randrange(9) * day + rng.choice([0, 1, 40_000, day - 1]) for _ in range(400)]
    events = [(rng.choice([1, 1, 1, 2]), rng.choice(["click", "qualified", "Click", "alive", None]), rng.choice([None, 0, 3]), t)
              for t in times]
    points = [(job, t + shift, name) for name, (job, t, shift) in enumerate(
        (job, t, shift) for job in (1, 2, 3) for t in times[:12] for shift in (-day, 0, 1))]
    log = spark.createDataFrame(events, "job_id long, custom_track string, bid int, second long").selectExpr(
        "*", "timestamp_seconds(second) AS event_time").drop("second")
    asked = spark.createDataFrame([*points, (None, start, -1), (1, None, -2)], "job_id long, second long, name int")
    found = {r["name"]: (r["job_id"], r["second"], r["clicks"], r["qualified"], float(r["spend"]))
             for r in totals_until(log, asked).collect()}
    assert found == {name: (job, second, *(sum(e[0] == job and e[3] < second and e[1] == stage for e in events)
                                           for stage in ("click", "qualified")),
                            float(sum(e[2] or 0 for e in events if e[0] == job and e[3] < second and e[1] == "click")))
                     for job, second, name in points}


@pytest.mark.parametrize("busy", [2, 5, 1000])
def test_similar_jobs_equal_all_pairs(spark, busy):
    """One user clicks every job, a few click many."""
    rng, users = random.Random(busy), defaultdict(set)
    for job in range(60):
        users[job] |= {"everywhere", *rng.sample(["many-1", "many-2", "many-3"], rng.randint(0, 2)),
                       *(f"u{rng.randint(0, 90)}" for _ in range(rng.choice([0, 0, 1, 3, 6])))}
    table = spark.createDataFrame([(job, uid) for job in users for uid in users[job]], "job_id long, uid string")
    expected = {}
    for a in users:
        ranked = sorted((-len(users[a] & users[b]) / len(users[a] | users[b]), b, len(users[a] & users[b]))
                        for b in users if b != a)
        expected.update({(a, rank): (b, common) for rank, (_, b, common) in enumerate(ranked[:10], 1)})
    found = similar_jobs(table, busy=busy).collect()
    assert {(r.job_id, r.rank): (r.similar_job_id, r.common_users) for r in found} == expected


def test_job_dimension_survives_restarts_and_late_changes(spark, changes, tmp_path):
    sink = ChangelogSink(spark, work_dir(spark, "jobs"), jobs.job_dimension_stream(
        spark.createDataFrame([], JOB_CHANGES_SCHEMA)).schema)
    checkpoint, landed = work_dir(spark, "jobs-checkpoint"), str(tmp_path / "landed")
    for part in (changes[1::2], changes[::2]):
        spark.createDataFrame(part, JOB_CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(landed)
        stream = spark.readStream.schema(JOB_CHANGES_SCHEMA).parquet(landed)
        jobs.start_job_dimension(stream, sink, checkpoint, DRAIN).awaitTermination()
    newest = {}
    for number, job, op, time, *values in changes:
        newest[job] = max(newest.get(job, (_at(1, month=1), 0)), (time, number, op, *map(str, values)))
    found = {r.id: r.last_changed for r in jobs.current_jobs(sink).collect()}
    assert found == {job: x[0] for job, x in newest.items() if x[2] != "delete"}
