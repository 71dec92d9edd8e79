"""Visits, the clean log and removal effects on small made-up logs and over portions of whole tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adfunnel.operators import channels, sessions
from adfunnel.operators.events import clean_events
from adfunnel.plans import streams, visits
from adfunnel.schemas import VISIT_SCHEMA
from adfunnel.session import work_dir
from adfunnel.sources.facttable import ManifestTable
from adfunnel.sources.tables import read_table
from adfunnel.streaming.sources import stream_table
from adfunnel.streaming.visits import start_visits


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_visits_do_not_depend_on_batches_or_restarts(spark, data_dir, tmp_path):
    """The log lands in five portions, shuffled so that many events land late, with a restart."""
    sf = os.path.join(data_dir, "sf0.001")
    log = read_table(spark, sf, "visit_log")
    table = ManifestTable(spark, work_dir(spark, "visits"), sessions.PIECE_SCHEMA)
    checkpoint = work_dir(spark, "visits-ck")
    for part in range(5):
        rows = log.where(F.pmod(F.xxhash64("create_time"), F.lit(5)) == part)
        if part:  # one event in four lands again
            rows = rows.union(log.where(F.pmod(F.xxhash64("create_time"), F.lit(4)) == 0))
        rows.coalesce(1).write.parquet(str(tmp_path / f"visit_log-{part}.parquet"))
        if part in (2, 4):
            stream = stream_table(spark, str(tmp_path), "visit_log", VISIT_SCHEMA, max_files_per_trigger=1)
            start_visits(stream, table, checkpoint, {"availableNow": True}).awaitTermination()
    assert len(table.loads()) == 5
    want = streams.stream_visits(spark, sf)
    assert _same(sessions.visits(table.read()), want) and want.count() > 0
    table.fold("batch", sessions.join_pieces, most=2)
    assert len(table.loads()) == 1 and _same(sessions.visits(table.read()), want)


def test_a_late_event_joins_two_visits(spark):
    pieces = [("u", 7, 0, 10, 2, 1, 0), ("u", None, 3_000, 3_000, 1, 0, 0), ("v", 7, 1_500, 1_500, 1, 0, 0)]
    late = [("u", 7, 1_500, 1_500, 1, 0, 1)]

    def found(rows):
        result = sessions.visits(spark.createDataFrame(rows, sessions.PIECE_SCHEMA)).where("uid = 'u'")
        return sorted(tuple(r) for r in result.select(
            F.unix_seconds("visit_start"), F.unix_seconds("visit_end"), "events", "clicks", "qualified", "jobs").collect())
    assert found(pieces) == [(0, 10, 2, 1, 0, 1), (3_000, 3_000, 1, 0, 0, 0)]
    assert found(pieces + late) == [(0, 3_000, 4, 1, 1, 1)]


def _removal_effects(paths):
    """Effects by following the chain step by step, once for each publisher."""
    steps = {}
    for places, won in paths:
        for a, b in zip(["start", *places], [*places, "won" if won else "lost"]):
            steps.setdefault(a, Counter())[b] += 1

    def chance(removed=None):
        at, won = {"start": 1.0}, 0.0
        for _ in range(3_000):
            following = Counter()
            for a, mass in at.items():
                for b, n in steps[a].items():
                    share = mass * n / steps[a].total()
                    if b == "won":
                        won += share
                    elif b not in ("lost", removed):
                        following[b] += share
            at = {a: mass for a, mass in following.items() if mass > 1e-15}
        return won
    whole = chance()
    return {p: 1 - chance(p) / whole if whole else 0.0 for p in steps if p != "start"}


def _paths(events):
    """Click paths of event rows, walked in plain Python."""
    groups = {}
    for r in events:
        if r.uid is not None:
            groups.setdefault((r.uid, r.job_id), []).append(r)
    for rows in groups.values():
        won = min((r.event_time for r in rows if r.custom_track == "qualified"), default=None)
        clicks = sorted((r for r in rows if r.custom_track == "click" and (won is None or r.event_time <= won)),
                        key=lambda r: (r.event_time, r.create_time))
        if clicks:
            yield [r.publisher_id or 0 for r in clicks], won is not None


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_removal_effects_equal_a_walk_over_the_chain(spark, data_dir, name):
    log = read_table(spark, os.path.join(data_dir, name), "visit_log")
    few = log.withColumn("publisher_id", F.pmod("publisher_id", F.lit(7)))
    events = clean_events(few, ["uid", "job_id", "custom_track", "publisher_id"])
    paths = list(_paths(events.collect()))
    want = _removal_effects(paths)
    rows = channels.channel_removal_effect(events).collect()
    assert {r.publisher_id: r.effect for r in rows} == pytest.approx(want, abs=1e-9)
    won = sum(w for _, w in paths)
    assert sum(r.applications for r in rows) == pytest.approx(won) and won > 0
    for r in rows:
        through = [w for places, w in paths if r.publisher_id in places]
        assert (r.paths, r.won_paths) == (len(through), sum(through))
        assert r.applications == pytest.approx(won * r.effect / sum(want.values()))


def test_removal_effects_without_applications(spark, data_dir):
    log = read_table(spark, os.path.join(data_dir, "sf0.001"), "visit_log").where("custom_track = 'click'")
    rows = channels.channel_removal_effect(clean_events(log, ["uid", "job_id", "custom_track", "publisher_id"])).collect()
    assert rows and all(r.effect == r.applications == r.won_paths == 0 for r in rows)
    empty = clean_events(log.limit(0), ["uid", "job_id", "custom_track", "publisher_id"])
    assert channels.channel_removal_effect(empty).count() == 0


def test_every_user_is_new_on_one_day(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    rows = visits.user_retention(spark, sf).where("day = 0")
    users = clean_events(read_table(spark, sf, "visit_log"), ["uid"], require_job=False).where("uid is not null")
    assert rows.agg(F.sum("users")).first()[0] == users.select("uid").distinct().count()
    assert rows.where("retention <> 1").count() == 0
