"""Load identity, atomic commits, replays and slices of the fact table."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adfunnel.operators import warehouse as wh
from adfunnel.plans import loads
from adfunnel.session import work_dir
from adfunnel.sources.facttable import FactTable
from adfunnel.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _inputs(spark, folder):
    return read_table(spark, folder, "tracking"), read_table(spark, folder, "job")


def test_retried_load_replaces_its_rows(spark, small):
    tracking, job = _inputs(spark, small)
    facts = loads.warehouse_copy(spark, small)
    before = facts.read().count()
    lo = loads.fact_checkpoint_micros(facts)
    where = wh.in_slice(loads.micros_lit(lo), None)
    first = loads.run_load(tracking, job, facts, "retry-me", where)
    n = first.rows.count()
    assert n > 0
    loads.run_load(tracking, job, facts, "retry-me", where)
    assert facts.read().count() == before + n


def test_failed_write_leaves_table_and_checkpoint(spark, small):
    tracking, job = _inputs(spark, small)
    facts = loads.warehouse_copy(spark, small)
    before = facts.read().count()
    checkpoint = loads.fact_checkpoint_micros(facts)
    rows = read_table(spark, small, "events_etl")
    broken = rows.withColumn("hour", F.when(F.col("hour") >= 0, F.raise_error(F.lit("disk lost")))
                             .cast("int"))
    with pytest.raises(Exception):
        facts.write_load(broken, "doomed")
    assert facts.read().count() == before
    assert loads.fact_checkpoint_micros(facts) == checkpoint
    assert "doomed" not in facts.loads()


def test_window_rerun_never_doubles(spark, small):
    tracking, job = _inputs(spark, small)
    facts = FactTable(spark, work_dir(spark, "window"))
    lo, hi = dt.datetime(2024, 5, 12), dt.datetime(2024, 5, 13, 12)
    a = loads.load_window(tracking, job, facts, lo, hi).rows.count()
    b = loads.load_window(tracking, job, facts, lo, hi).rows.count()
    assert a == b == facts.read().count()


def test_split_loads_sum_to_one_load(spark, small):
    tracking, job = _inputs(spark, small)
    whole = FactTable(spark, work_dir(spark, "whole"))
    loads.run_load(tracking, job, whole, "all", None)
    split = FactTable(spark, work_dir(spark, "split"))
    cut = dt.datetime(2024, 5, 14, 7, 30)
    loads.load_window(tracking, job, split, dt.datetime(1998, 1, 1), cut)
    loads.incremental_load(tracking, job, split)
    a = whole.read().agg(F.sum("click"), F.sum("spend_hour"), F.sum("qualified")).first()
    b = split.read().agg(F.sum("click"), F.sum("spend_hour"), F.sum("qualified")).first()
    assert tuple(a) == tuple(b)
    merged = wh.compact_facts(split.read()).drop("Last_Updated_At")
    assert merged.exceptAll(whole.read().drop("Last_Updated_At")).count() == 0


def test_catch_up_completes_a_slice_cut_short(spark, small):
    tracking, job = _inputs(spark, small)
    facts = loads.warehouse_copy(spark, small)
    start = loads.fact_checkpoint_micros(facts)
    stop = start + 28 * loads.MICROS_PER_HOUR + 10 * 60_000_000
    # A first run over a log that ends in the middle of a slice.
    partial = tracking.where(F.col("ts") <= F.lit(
        (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=stop)).strftime("%Y-%m-%d %H:%M:%S")))
    first_ids = loads.catch_up(partial, job, facts)
    assert first_ids and all(i.startswith("window-") for i in first_ids)
    rest_ids = loads.catch_up(tracking, job, facts)
    assert not set(first_ids) & set(rest_ids)
    fresh = loads.warehouse_copy(spark, small)
    all_ids = loads.catch_up(tracking, job, fresh)
    columns = [*wh.HOUR_KEY, "click", "conversion", "qualified", "unqualified", "spend_hour"]
    got = wh.merge_partial_rows(facts.read_loads(first_ids + rest_ids)).select(*columns)
    want = wh.merge_partial_rows(fresh.read_loads(all_ids)).select(*columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_retry_changes_nothing(spark, small):
    tracking, job = _inputs(spark, small)
    facts = loads.warehouse_copy(spark, small)
    first = loads.upsert(tracking, job, facts)
    rows = first.collect()
    again = loads.upsert(tracking, job, facts).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    keys = first.select(*wh.HOUR_KEY).distinct().count()
    assert keys == len(rows)


def test_compact_keeps_totals(spark, small):
    facts_df = read_table(spark, small, "events_etl")
    compacted = wh.compact_facts(facts_df)
    a = facts_df.distinct().agg(F.sum("click"), F.sum("qualified"), F.sum("spend_hour")).first()
    b = compacted.agg(F.sum("click"), F.sum("qualified"), F.sum("spend_hour")).first()
    assert tuple(a) == tuple(b)


def test_empty_slice_writes_nothing(spark, small):
    tracking, job = _inputs(spark, small)
    facts = FactTable(spark, work_dir(spark, "empty"))
    result = loads.load_window(tracking, job, facts, dt.datetime(2030, 1, 1), dt.datetime(2030, 1, 2))
    assert result.stamp_micros is None and result.rows.count() == 0
    assert not facts.exists()


def test_sink_high_water_of_missing_table(spark, tmp_path):
    from adfunnel.plans import warehouse
    row = warehouse.sink_high_water(spark, str(tmp_path)).first()
    assert row[0] == dt.datetime(1998, 1, 1, 23, 59, 59)


def test_loads_merged_by_a_compaction_are_not_added_again(spark, small):
    tracking, job = _inputs(spark, small)
    facts = FactTable(spark, work_dir(spark, "merged"))
    lo, hi = dt.datetime(2024, 5, 12), dt.datetime(2024, 5, 13, 12)
    loads.load_window(tracking, job, facts, lo, hi)
    clicks = facts.read().agg(F.sum("click")).first()[0]
    loads.compact(facts)
    loads.load_window(tracking, job, facts, lo, hi)
    assert facts.read().agg(F.sum("click")).first()[0] == clicks > 0
    loads.load_window(tracking, job, facts, hi, hi + dt.timedelta(days=1))
    assert facts.read().agg(F.sum("click")).first()[0] > clicks


@pytest.mark.parametrize("merge", ["compact", "upsert", "full_rebuild"])
def test_rerun_of_a_merged_slice_finds_late_events(spark, small, merge):
    tracking, job = _inputs(spark, small)
    start, noon, midnight = dt.datetime(2024, 5, 12), dt.datetime(2024, 5, 13, 12), dt.datetime(2024, 5, 14)
    # The log before a third of the slice's events, and all later ones, have landed.
    late = F.pmod(F.xxhash64("create_time"), F.lit(3)) == 0
    early = tracking.where(~late & (F.col("ts") <= "2024-05-13 12:00:00"))
    facts = FactTable(spark, work_dir(spark, "late"))
    loads.load_window(early, job, facts, start, noon)
    if merge == "compact":
        loads.compact(facts)
    else:
        getattr(loads, merge)(early, job, facts)
    loads.load_window(tracking, job, facts, noon, midnight)  # the rest of a date that was merged in part
    for _ in range(2):
        assert loads.load_window(tracking, job, facts, start, noon).rows.count() > 0
    want = FactTable(spark, work_dir(spark, "at-once"))
    loads.load_window(tracking, job, want, start, midnight)
    columns = [*wh.HOUR_KEY, "click", "conversion", "qualified", "unqualified", "spend_hour"]
    on_dates = F.col("date") >= F.lit(start.date())
    a, b = (wh.merge_partial_rows(t.read().where(on_dates)).select(*columns) for t in (facts, want))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and b.count() > 0


def test_stream_loads_are_put_together(spark, small):
    facts = FactTable(spark, work_dir(spark, "folded"))
    rows = read_table(spark, small, "events_etl").limit(3).coalesce(1)
    for batch in range(5):
        facts.write_load(rows, f"stream-a-{batch:012d}", {"stamp_us": batch})
        facts.fold("stream-a", most=2)
    assert len(facts.loads()) == 2 and facts.read().count() == 15 and facts.checkpoint_micros() == 4
    facts.write_load(rows, "stream-a-000000000001", {"stamp_us": 1})  # a replayed batch
    facts.write_load(rows, "stream-b-000000000001", {"stamp_us": 1})
    assert facts.read().count() == 18
