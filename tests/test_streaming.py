"""Streaming jobs over a log split into several files, so copies and late events cross
micro-batches, including a stop and restart."""

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adfunnel.operators import warehouse as wh
from adfunnel.operators.events import HOUR_KEY
from adfunnel.operators.funnel import MEASURES
from adfunnel.plans import loads
from adfunnel.schemas import FACT_SCHEMA, TRACKING_SCHEMA
from adfunnel.session import work_dir
from adfunnel.sources.facttable import FactTable
from adfunnel.sources.tables import read_table
from adfunnel.streaming import jobs
from adfunnel.streaming.sinks import ChangelogSink
from adfunnel.streaming.sources import stream_table

DRAIN = {"availableNow": True}
PARTS = 4


@pytest.fixture(scope="module")
def split_log(data_dir, tmp_path_factory):
    """The sf0.01 log cut into consecutive files in arrival (file) order."""
    src = pq.read_table(os.path.join(data_dir, "sf0.01", "tracking.parquet"))
    folder = tmp_path_factory.mktemp("split")
    step = -(-src.num_rows // PARTS)
    for i in range(PARTS):
        path = folder / f"tracking-{i:03d}.parquet"
        pq.write_table(src.slice(i * step, step), path)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))
    return str(folder), src.num_rows


def _stream(spark, folder):
    return stream_table(spark, folder, "tracking", TRACKING_SCHEMA, max_files_per_trigger=1)


def test_stream_load_over_batches_equals_one_load(spark, data_dir, split_log):
    folder, _ = split_log
    sf = os.path.join(data_dir, "sf0.01")
    job = read_table(spark, sf, "job")
    facts = FactTable(spark, work_dir(spark, "stream-facts"))
    facts.adopt(os.path.join(sf, "events_etl.parquet"), "existing")
    q = jobs.start_stream_load(_stream(spark, folder), job, facts, work_dir(spark, "ck"), DRAIN)
    q.awaitTermination()
    streamed = [i for i in facts.loads() if i.startswith("stream-")]
    assert len(streamed) >= 2
    got = wh.merge_partial_rows(facts.read_loads(streamed)).drop("Last_Updated_At")
    want = loads.incremental_load_job(spark, sf).drop("Last_Updated_At")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_load_restart_neither_loses_nor_repeats(spark, data_dir, split_log, tmp_path):
    folder, _ = split_log
    sf = os.path.join(data_dir, "sf0.01")
    job = read_table(spark, sf, "job")
    live = tmp_path / "live"
    live.mkdir()
    names = sorted(os.listdir(folder))
    for name in names[:2]:
        os.link(os.path.join(folder, name), live / name)
    facts = FactTable(spark, work_dir(spark, "restart-facts"))
    checkpoint = work_dir(spark, "restart-ck")
    jobs.start_stream_load(_stream(spark, str(live)), job, facts, checkpoint, DRAIN).awaitTermination()
    for name in names[2:]:
        os.link(os.path.join(folder, name), live / name)
    jobs.start_stream_load(_stream(spark, str(live)), job, facts, checkpoint, DRAIN).awaitTermination()
    got = wh.merge_partial_rows(facts.read()).drop("Last_Updated_At")
    empty = FactTable(spark, work_dir(spark, "restart-ref"))
    want = loads.run_load(read_table(spark, sf, "tracking"), job, empty, "all", None).rows
    want = want.drop("Last_Updated_At")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_load_keeps_ids_of_taken_events_only(spark, tmp_path):
    """Copies count once, and events that the load doesn't take are dropped before ids are kept."""
    made_up = [("a", 1, "click", 2, "2024-05-02 10:00:00"), ("a", 1, "click", 2, "2024-05-02 10:00:00"),
               ("b", 1, "click", None, "2024-05-02 10:59:59"), ("c", 1, None, None, "2024-05-02 11:00:00"),
               ("old", 1, "click", 5, "2024-04-30 10:00:00"), ("at start", 1, "click", 5, "2024-05-01 00:00:00"),
               ("no job", None, "click", 5, "2024-05-02 10:00:00"), ("no time", 1, "click", 5, None),
               ("bad time", 1, "click", 5, "2024-05-02T10:00:00Z")]
    names = ("create_time", "job_id", "custom_track", "bid", "ts")
    rows = [tuple(dict(zip(names, r)).get(c) for c in TRACKING_SCHEMA.names) for r in made_up]
    spark.createDataFrame(rows, TRACKING_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "landed"))
    job = spark.createDataFrame([(1, 7)], "id long, company_id long")
    facts, checkpoint = FactTable(spark, work_dir(spark, "narrow")), work_dir(spark, "narrow-ck")
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    jobs.HadoopFiles(spark, checkpoint).create_exclusive(
        f"{checkpoint}_start/start.json", f'{{"checkpoint_micros": {int(start.timestamp()) * 1_000_000}}}')
    stream = spark.readStream.schema(TRACKING_SCHEMA).parquet(str(tmp_path / "landed"))
    query = jobs.start_stream_load(stream, job, facts, checkpoint, DRAIN)
    query.awaitTermination()
    got = facts.read().select("job_id", "hour", "publisher_id", "company_id", "click", "spend_hour").collect()
    assert [tuple(r) for r in got] == [(1, 10, 0, 7, 2, 2.0)]
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 3


def test_stream_load_moves_only_the_columns_it_needs(spark, tmp_path):
    stream = spark.readStream.schema(TRACKING_SCHEMA).parquet(str(tmp_path))
    assert set(jobs.arrivals_after(stream, 0).columns) == {
        "create_time", "event_time", "read_at", "job_id", "custom_track", "bid", "publisher_id", "campaign_id", "group_id"}


def test_stream_dedupe_passes_each_event_once(spark, split_log):
    folder, _ = split_log
    out = work_dir(spark, "clean")
    jobs.start_dedupe(_stream(spark, folder), out, work_dir(spark, "ck"), DRAIN).awaitTermination()
    clean = spark.read.schema(TRACKING_SCHEMA).parquet(out)
    raw = spark.read.parquet(folder)
    assert clean.count() == raw.select("create_time").distinct().count()
    assert clean.exceptAll(raw.distinct()).count() == 0


def test_hourly_funnel_between_on_time_and_all_events(spark, data_dir, split_log):
    folder, _ = split_log
    sink_schema = FACT_SCHEMA
    schema = type(sink_schema)([sink_schema[c] for c in (*HOUR_KEY, *MEASURES)])
    sink = ChangelogSink(spark, work_dir(spark, "hourly"), schema)
    jobs.start_hourly_funnel(_stream(spark, folder), sink, work_dir(spark, "ck"),
                             trigger=DRAIN).awaitTermination()
    got = {tuple(r[:6]): r for r in sink.latest(list(HOUR_KEY)).collect()}
    from adfunnel.plans import funnel
    everything = {tuple(r[:6]): r for r in funnel.hourly_funnel(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert set(got) <= set(everything)
    for key, row in got.items():
        for m in ("click", "conversion", "qualified", "unqualified"):
            assert (row[m] or 0) <= (everything[key][m] or 0)
    missing = set(everything) - set(got)
    assert len(missing) < 0.05 * len(everything)


def test_late_events_side_output(spark, split_log):
    folder, _ = split_log
    from adfunnel.sources.facttable import ManifestTable
    from pyspark.sql.types import LongType, StructField, StructType
    side = ManifestTable(spark, work_dir(spark, "late"), TRACKING_SCHEMA)
    marks = ManifestTable(spark, work_dir(spark, "marks"),
                          StructType([StructField("max_us", LongType()), StructField("batch_id", LongType())]))
    jobs.start_late_events(_stream(spark, folder), side, marks, work_dir(spark, "ck"),
                           trigger=DRAIN).awaitTermination()
    late = side.read()
    assert late.count() > 0
    assert late.where(F.col("job_id").isNull()).count() == 0


def _split_file(src_path, folder, name, parts, order_by=None):
    table = pq.read_table(src_path)
    if order_by:
        table = table.sort_by(order_by)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = folder / f"{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def test_dedupe_restart_neither_loses_nor_repeats(spark, split_log, tmp_path):
    folder, _ = split_log
    live = tmp_path / "live"
    live.mkdir()
    names = sorted(os.listdir(folder))
    out, checkpoint = work_dir(spark, "clean"), work_dir(spark, "ck")
    for i, name in enumerate(names):
        os.link(os.path.join(folder, name), live / name)
        if i in (1, len(names) - 1):
            jobs.start_dedupe(_stream(spark, str(live)), out, checkpoint, DRAIN).awaitTermination()
    clean = spark.read.schema(TRACKING_SCHEMA).parquet(out)
    raw = spark.read.parquet(folder)
    assert clean.count() == raw.select("create_time").distinct().count()
    assert clean.select("create_time").distinct().count() == clean.count()


@pytest.mark.parametrize("merged", [False, True])
@pytest.mark.parametrize("stream_first", [False, True])
def test_rerun_of_a_slice_leaves_streamed_events_to_the_stream(spark, data_dir, tmp_path, merged, stream_first):
    """A slice is loaded, a stream brings events that land later, and the slice is loaded again."""
    folder = os.path.join(data_dir, "sf0.001")
    tracking, job = read_table(spark, folder, "tracking"), read_table(spark, folder, "job")
    lo, hi = dt.datetime(2024, 5, 12), dt.datetime(2024, 5, 13, 12)
    tracking = tracking.where(F.col("ts").between("2024-05-12 00:00:01", "2024-05-13 12:00:00"))
    late = (F.pmod(F.xxhash64("create_time"), F.lit(3)) == 0) | (F.col("ts") > "2024-05-13 06:00:00")
    tracking.where(late).coalesce(1).write.parquet(str(tmp_path / "landed"))
    facts, checkpoint = FactTable(spark, work_dir(spark, "shared")), work_dir(spark, "shared-ck")
    if stream_first:
        jobs.start_checkpoint(facts, f"{checkpoint}_start")
    loads.load_window(tracking.where(~late), job, facts, lo, hi)
    if merged:
        loads.compact(facts)
    stream = spark.readStream.schema(TRACKING_SCHEMA).parquet(str(tmp_path / "landed"))
    jobs.start_stream_load(stream, job, facts, checkpoint, DRAIN).awaitTermination()
    assert any(name.startswith("stream-") for name in facts.loads())
    for _ in range(2):
        loads.load_window(tracking, job, facts, lo, hi)
    want = FactTable(spark, work_dir(spark, "shared-once"))
    loads.load_window(tracking, job, want, lo, hi)
    columns = [*HOUR_KEY, "click", "conversion", "qualified", "unqualified", "spend_hour"]
    a, b = (wh.merge_partial_rows(t.read()).select(*columns) for t in (facts, want))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and b.count() > 0


def test_rerun_needs_the_dates_in_the_log(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    tracking, job = read_table(spark, folder, "tracking"), read_table(spark, folder, "job")
    facts = FactTable(spark, work_dir(spark, "old"))
    lo, hi = dt.datetime(2024, 5, 12), dt.datetime(2024, 5, 15)
    loads.load_window(tracking, job, facts, lo, hi)
    loads.compact(facts)
    before = facts.read().count()
    with pytest.raises(ValueError, match="the log starts on 2024-05-14"):
        loads.load_window(tracking.where("ts >= '2024-05-14'"), job, facts, lo, hi)
    assert facts.read().count() == before
