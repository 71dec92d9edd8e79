"""Warehouse loads: incremental, bounded, daily, catch-up, full rebuild, upsert and compaction.

Every load scans the log once. Its per-key aggregates (including the newest
event time per key) are checkpointed to the shared checkpoint folder, so the
load's stamp and its rows come from exactly the same events even if the log
grows meanwhile, and an executor lost during the write does not rescan it.
The stamp is read back as one number; rows are written to the fact table as
one atomic, replayable load (see ``adfunnel.sources.facttable``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adfunnel.operators import warehouse as wh
from adfunnel.operators.events import FUNNEL_COLUMNS, clean_events, ts_text_bounds
from adfunnel.functions.timeparse import event_time, uuid_v1_arrival
from adfunnel.schemas import FACT_SCHEMA, TRACKING_SCHEMA
from adfunnel.session import checkpoint_root, work_dir
from adfunnel.sources.facttable import FactTable, ManifestTable
from adfunnel.sources.jdbc import RelationalFacts
from adfunnel.sources.tables import read_table, table_path

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
BEGINNING = -(1 << 62)
DEFAULT_CHECKPOINT_MICROS = int(wh.DEFAULT_CHECKPOINT.timestamp() * 1_000_000)


@dataclass
class LoadResult:
    """What one load did: its id, stamp (epoch microseconds, None when nothing was written),
    the rows it appended and the log rows it set aside for an unusable ts."""
    load_id: str
    stamp_micros: int | None
    rows: DataFrame
    rejected: DataFrame


def micros_lit(micros: int) -> Column:
    return F.timestamp_micros(F.lit(int(micros)))


def micros_text(micros: int) -> str:
    t = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    return t.strftime("%Y%m%dT%H%M%S")


def ts_text(micros: int) -> str:
    """UTC whole-second text (rounded down) in the log's ``ts`` format."""
    t = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    return t.strftime("%Y-%m-%d %H:%M:%S")


def slice_prefilter(lo_us: int | None, hi_us: int | None):
    return ts_text_bounds(None if lo_us is None else ts_text(lo_us),
                          None if hi_us is None else ts_text(hi_us))


def fact_checkpoint_micros(facts: FactTable) -> int:
    """Newest ``Last_Updated_At`` of committed loads (from the manifest), or the default."""
    value = facts.checkpoint_micros()
    return DEFAULT_CHECKPOINT_MICROS if value is None else int(value)


def _stamp_and_size(aggs: DataFrame) -> tuple[int | None, int]:
    row = aggs.agg(F.max(F.unix_micros("newest")), F.count_if(wh.has_stage_event())).first()
    return (None if row[0] is None else int(row[0])), int(row[1])


REJECT_SCHEMA = StructType([TRACKING_SCHEMA[c] for c in ("create_time", "job_id", "custom_track", "ts")])


def rejects_table(facts: FactTable) -> ManifestTable:
    """Log rows set aside by the loads of ``facts`` for an unusable ts, one entry per load
    (the event id and the fields that place an event; the id finds the full row in the log)."""
    return ManifestTable(facts.spark, f"{facts.root}_rejected", REJECT_SCHEMA)


def joined_spans(entries: list[dict]) -> list[list[int]]:
    """The event times that fact-table entries stand for, as sorted spans ``lo < time <= hi`` in epoch
    microseconds. An entry that does not record them stands for all times up to its stamp."""
    spans = [span for e in entries for span in (e["spans"] if "spans" in e else
             [[BEGINNING, e["stamp_us"]]] if e.get("stamp_us") is not None else [])]
    out: list[list[int]] = []
    for lo, hi in sorted(spans):
        if out and lo <= out[-1][1]:
            out[-1][1] = max(hi, out[-1][1])
        else:
            out.append([lo, hi])
    return out


def streamed_spans(entries: list[dict]) -> list[list[int]]:
    """The event times that streams load: after a stream's start, up to the newest event it has read.
    Late events of these times are the stream's too, so no other load may take them."""
    return joined_spans([{"spans": e.get("streamed", [])} for e in entries])


def _in_spans(spans: list[list[int]], time: Column | None = None) -> Column:
    time, found = F.unix_micros("event_time") if time is None else time, F.lit(False)
    for lo, hi in spans:
        found = found | ((time > lo) & (time <= hi))
    return found


def _reload_merged(tracking: DataFrame, job: DataFrame, facts: FactTable, home: str,
                   span: tuple[int, int]) -> tuple[int | None, DataFrame]:
    """Compute the dates of ``span`` in the merged entry ``home`` anew from the log; returns the newest
    stamp and the rows of those dates.

    An hourly row of a merged entry can hold events of several loads, so whole dates are replaced.
    They take the events that the entry stands for, and those of ``span``, but none that another
    entry holds or that a later load will bring. Hours that a stream loaded before it was merged stay
    as they are, as the log does not tell which of their events the stream has yet to read. Dates that
    the log no longer holds cannot be computed anew and raise an error.
    """
    first, last = (span[0] + 1) // MICROS_PER_DAY, span[1] // MICROS_PER_DAY
    start, end = first * MICROS_PER_DAY - 1, (last + 1) * MICROS_PER_DAY - 1
    entries = facts.loads()
    merged = entries.pop(home)
    spans = joined_spans([merged, {"spans": [list(span)]}])
    others = joined_spans([e for e in entries.values() if "spans" in e]) + streamed_spans(list(entries.values()))
    frozen = [[lo // MICROS_PER_HOUR * MICROS_PER_HOUR - 1, -(-hi // MICROS_PER_HOUR) * MICROS_PER_HOUR - 1]
              for lo, hi in streamed_spans([merged])]
    oldest = tracking.agg(F.min(event_time("ts"))).first()[0]
    if oldest is not None and first < (oldest.date() - dt.date(1970, 1, 1)).days:
        held = facts.read_load(home).where(F.unix_date("date").between(first, last))
        if held.where(F.col("date") < F.lit(oldest.date())).limit(1).count():
            raise ValueError(f"the log starts on {oldest:%Y-%m-%d}, after dates of this load")

    def near(found: list[list[int]]) -> Column:
        return _in_spans([[max(lo, start), min(hi, end)] for lo, hi in found if lo < end and hi > start])

    aggs = wh.slice_aggregates(clean_events(
        tracking, FUNNEL_COLUMNS, where=near(spans) & ~near(others) & ~near(frozen),
        prefilter=slice_prefilter(start, end))).checkpoint(eager=True)
    stamp, n_rows = _stamp_and_size(aggs)
    if stamp is None or n_rows == 0:
        return None, tracking.sparkSession.createDataFrame([], FACT_SCHEMA)
    stamp = max(stamp, merged.get("stamp_us") or stamp)
    hour_start = (F.unix_date("date").cast("long") * 24 + F.col("hour")) * MICROS_PER_HOUR
    replaced = F.unix_date("date").between(first, last) & ~_in_spans(frozen, hour_start)
    facts.replace(facts.read_load(home).where(~replaced).unionByName(wh.fact_rows(aggs, job, micros_lit(stamp))),
                  home, {"stamp_us": stamp, "spans": spans, "streamed": merged.get("streamed", [])}, [home])
    return stamp, facts.read_load(home).where(replaced)


def run_load(tracking: DataFrame, job: DataFrame, facts: FactTable, load_id: str,
             where: Column | None, prefilter: Column | None = None,
             arrived: Column | None = None, span: tuple[int, int | None] | None = None) -> LoadResult:
    """Load the taken events (job, valid ts, ``where``) as one load with id ``load_id``.

    ``prefilter`` is an optional scan-pushable superset of ``where``. Rows with
    a job but an unusable ts cannot be placed by event time; those whose
    arrival time (from the event id) satisfies ``arrived`` are set aside in the
    load's entry of ``rejects_table(facts)``, replaced on a retry.

    ``span`` has the event times of ``where`` (after the first, up to the second, or
    open). If a compaction, merge or rebuild has taken in the load's rows, a load
    of a closed span replaces its dates in the merged entry, so events that have reached
    them since are found; any other load is not run again.
    """
    spark = tracking.sparkSession
    checkpoint_root(spark)
    home = facts.merged_into(load_id)
    if home is not None:
        rejected = wh.rejected_rows(tracking).where(F.lit(True) if arrived is None else arrived)
        stamp, rows = None, spark.createDataFrame([], FACT_SCHEMA)
        if span is not None and span[1] is not None:
            stamp, rows = _reload_merged(tracking, job, facts, home, span)
            if stamp is not None and arrived is not None:
                rejects_table(facts).write_load(rejected.select(*REJECT_SCHEMA.fieldNames()), load_id)
        return LoadResult(load_id, stamp, rows, rejected)
    streamed = streamed_spans(list(facts.loads().values()))
    if streamed:
        where = ~_in_spans(streamed) if where is None else where & ~_in_spans(streamed)
    taken = clean_events(tracking, FUNNEL_COLUMNS, where=where, prefilter=prefilter)
    aggs = wh.slice_aggregates(taken).checkpoint(eager=True)
    stamp, n_rows = _stamp_and_size(aggs)
    rejected = wh.rejected_rows(tracking)
    if arrived is not None:
        rejected = rejected.where(arrived)
    if stamp is None or n_rows == 0:
        return LoadResult(load_id, None, spark.createDataFrame([], FACT_SCHEMA), rejected)
    meta = {"stamp_us": stamp}
    if span is not None:
        meta["spans"] = [[span[0], stamp if span[1] is None else span[1]]]
    facts.write_load(wh.fact_rows(aggs, job, micros_lit(stamp)), load_id, meta)
    if arrived is not None:
        rejects_table(facts).write_load(rejected.select(*REJECT_SCHEMA.fieldNames()), load_id)
    return LoadResult(load_id, stamp, facts.read_load(load_id), rejected)


def _arrival_in(lo_us: int | None, hi_us: int | None) -> Column:
    arrival = F.unix_micros(uuid_v1_arrival("create_time"))
    cond = arrival.isNotNull()
    if lo_us is not None:
        cond = cond & (arrival > F.lit(lo_us))
    if hi_us is not None:
        cond = cond & (arrival <= F.lit(hi_us))
    return cond


def incremental_load(tracking: DataFrame, job: DataFrame, facts: FactTable) -> LoadResult:
    """One load of the events newer than the fact table's checkpoint.

    The load is named after its checkpoint, so a retry of the same load
    replaces its earlier attempt, and a load right after a successful one
    finds nothing newer and writes nothing.
    """
    lo = fact_checkpoint_micros(facts)
    return run_load(tracking, job, facts, f"after-{micros_text(lo)}",
                    wh.in_slice(micros_lit(lo), None), slice_prefilter(lo, None),
                    arrived=_arrival_in(lo, None), span=(lo, None))


def relational_load(tracking: DataFrame, job: DataFrame, facts: RelationalFacts) -> int:
    """One load of the events newer than a relational fact table's checkpoint, appended there in
    one statement that a retry cannot repeat. Returns the number of hourly rows of the load."""
    checkpoint_root(tracking.sparkSession)
    found = facts.checkpoint_micros()
    lo = DEFAULT_CHECKPOINT_MICROS if found is None else found
    aggs = wh.slice_aggregates(clean_events(
        tracking, FUNNEL_COLUMNS, where=wh.in_slice(micros_lit(lo), None),
        prefilter=slice_prefilter(lo, None))).checkpoint(eager=True)
    stamp, n_rows = _stamp_and_size(aggs)
    if stamp is not None and n_rows:
        facts.append(wh.fact_rows(aggs, job, micros_lit(stamp)))
    return n_rows


def load_window(tracking: DataFrame, job: DataFrame, facts: FactTable,
                lo: dt.datetime, hi: dt.datetime) -> LoadResult:
    """Load the closed slice ``(lo, hi]``; rerunning the same slice replaces its rows."""
    lo_us, hi_us = _micros(lo), _micros(hi)
    if lo_us >= hi_us:
        raise ValueError("lo must be before hi")
    return run_load(tracking, job, facts, window_load_id(lo_us, hi_us),
                    wh.in_slice(micros_lit(lo_us), micros_lit(hi_us)), slice_prefilter(lo_us, hi_us),
                    arrived=_arrival_in(lo_us, hi_us), span=(lo_us, hi_us))


def daily_load(tracking: DataFrame, job: DataFrame, facts: FactTable, day: dt.date) -> LoadResult:
    """Load one calendar day (UTC); rerunning the day replaces the rows written for it."""
    start = _micros(dt.datetime(day.year, day.month, day.day))
    end = start + MICROS_PER_DAY
    on_day = (F.col("event_time") >= micros_lit(start)) & (F.col("event_time") < micros_lit(end))
    return run_load(tracking, job, facts, f"day-{day:%Y%m%d}", on_day,
                    ts_text_bounds(f"{day - dt.timedelta(days=1):%Y-%m-%d} 23:59:59",
                                   f"{day:%Y-%m-%d} 23:59:59"),
                    arrived=_arrival_in(start, end), span=(start - 1, end - 1))


def window_load_id(lo_us: int, hi_us: int) -> str:
    return f"window-{micros_text(lo_us)}-{micros_text(hi_us)}"


def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1_000_000)


def catch_up(tracking: DataFrame, job: DataFrame, facts: FactTable, slice_hours: int = 6
             ) -> list[str]:
    """Load the backlog after the checkpoint in consecutive slices of ``slice_hours``.

    The backlog is aggregated in one pass keyed by slice and written in one
    job, one folder per slice; the slices are then committed one after the
    other in time order, each as its own window load. A stop part-way leaves
    a prefix of slices committed, and the next run starts after the newest
    event loaded, so a slice that was loaded before its last events landed is
    completed. Slices without events are skipped. Returns the ids of the loads committed.
    """
    spark = tracking.sparkSession
    checkpoint_root(spark)
    width = slice_hours * MICROS_PER_HOUR
    start = fact_checkpoint_micros(facts)
    taken = clean_events(tracking, FUNNEL_COLUMNS, where=wh.in_slice(micros_lit(start), None),
                         prefilter=slice_prefilter(start, None))
    slice_no = F.floor((F.unix_micros("event_time") - F.lit(start) - F.lit(1)) / F.lit(width))
    aggs = wh.slice_aggregates(taken.withColumn("slice", slice_no.cast("long")),
                               extra_keys=("slice",)).checkpoint(eager=True)
    # One value per six-hour slice of the backlog reaches the driver.
    stamps = {int(r[0]): int(r[1]) for r in aggs.groupBy("slice").agg(
        F.max(F.unix_micros("newest"))).collect()}
    if not stamps:
        return []
    ids = {i: window_load_id(start + i * width, start + (i + 1) * width) for i in sorted(stamps)}
    stamp_map = F.create_map(*[x for i, s in stamps.items() for x in (F.lit(i), F.lit(s))])
    rows = wh.fact_rows(aggs, job, F.timestamp_micros(stamp_map[F.col("slice")]), extra=("slice",))
    rows = rows.withColumn("load_id", F.create_map(
        *[x for i, name in ids.items() for x in (F.lit(i), F.lit(name))])[F.col("slice")])
    staged = facts.stage(rows, "load_id")
    committed = []
    for i in ids:
        if ids[i] in staged:
            facts.commit({ids[i]: staged[ids[i]]}, meta={ids[i]: {
                "stamp_us": stamps[i], "spans": [[start + i * width, start + (i + 1) * width]]}})
            committed.append(ids[i])
    return committed


def full_rebuild(tracking: DataFrame, job: DataFrame, facts: FactTable) -> DataFrame:
    """Replace the fact table with one row per hourly key over the whole log, atomically."""
    spark = tracking.sparkSession
    checkpoint_root(spark)
    aggs = wh.slice_aggregates(clean_events(tracking, FUNNEL_COLUMNS)).checkpoint(eager=True)
    stamp, n_rows = _stamp_and_size(aggs)
    held = list(facts.loads().values())
    if stamp is None or n_rows == 0:
        facts.replace(spark.createDataFrame([], FACT_SCHEMA), "rebuild", {"stamp_us": None})
        return facts.read()
    facts.replace(wh.fact_rows(aggs, job, micros_lit(stamp)), f"rebuild-{micros_text(stamp)}",
                  {"stamp_us": stamp, "spans": [[BEGINNING, stamp]], "streamed": streamed_spans(held)})
    return facts.read()


def upsert(tracking: DataFrame, job: DataFrame, facts: FactTable) -> DataFrame:
    """Merge the next incremental load into the table by hourly key and rewrite it atomically.

    A retried merge finds nothing newer than the merged table's checkpoint and
    rewrites the same rows.
    """
    spark = tracking.sparkSession
    checkpoint_root(spark)
    lo = fact_checkpoint_micros(facts)
    taken = clean_events(tracking, FUNNEL_COLUMNS, where=wh.in_slice(micros_lit(lo), None),
                         prefilter=slice_prefilter(lo, None))
    aggs = wh.slice_aggregates(taken).checkpoint(eager=True)
    stamp, n_rows = _stamp_and_size(aggs)
    new_rows = (wh.fact_rows(aggs, job, micros_lit(stamp)) if stamp is not None and n_rows
                else spark.createDataFrame([], FACT_SCHEMA))
    entries = facts.loads()
    read = list(entries)
    merged = wh.upsert_facts(facts.read_loads(read), new_rows, job)
    held = list(entries.values())
    newest = facts.checkpoint_micros()
    if stamp is not None and n_rows:
        newest = stamp if newest is None else max(newest, stamp)
        held.append({"spans": [[lo, stamp]]})
    facts.replace(merged, f"merged-{micros_text(stamp if stamp else lo)}",
                  {"stamp_us": newest, "spans": joined_spans(held), "streamed": streamed_spans(held)}, read)
    return facts.read()


def compact(facts: FactTable) -> DataFrame:
    """Replace the table with one row per hourly key, atomically."""
    entries = facts.loads()
    read = list(entries)
    merged = wh.compact_facts(facts.read_loads(read))
    newest = facts.checkpoint_micros()
    facts.replace(merged, f"compacted-{micros_text(fact_checkpoint_micros(facts))}",
                  {"stamp_us": newest, "spans": joined_spans(list(entries.values())),
                   "streamed": streamed_spans(list(entries.values()))}, read)
    return facts.read()


# -- jobs over a folder of tables ------------------------------------------------

def warehouse_copy(spark: SparkSession, folder: str) -> FactTable:
    """A managed fact table in a new work folder, starting from the folder's ``events_etl``.

    The existing table is adopted in place (not copied); loads then go to the
    work folder, leaving the source folder untouched.
    """
    facts = FactTable(spark, work_dir(spark, "events_etl"))
    facts.adopt(table_path(folder, "events_etl"), "existing")
    return facts


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "tracking"), read_table(spark, folder, "job")


def incremental_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """One warehouse load after the fact table's checkpoint; returns the appended rows."""
    tracking, job = _inputs(spark, folder)
    return incremental_load(tracking, job, warehouse_copy(spark, folder)).rows


def load_window_job(spark: SparkSession, folder: str,
                    lo: dt.datetime = dt.datetime(2024, 5, 12, 0, 0, 0),
                    hi: dt.datetime = dt.datetime(2024, 5, 13, 12, 0, 0)) -> DataFrame:
    """Load the slice (lo, hi] of the log; returns the rows written."""
    tracking, job = _inputs(spark, folder)
    return load_window(tracking, job, warehouse_copy(spark, folder), lo, hi).rows


def daily_funnel_load_job(spark: SparkSession, folder: str,
                          day: dt.date = dt.date(2024, 5, 15)) -> DataFrame:
    """Build and write one calendar day's hourly facts; returns the rows written."""
    tracking, job = _inputs(spark, folder)
    return daily_load(tracking, job, warehouse_copy(spark, folder), day).rows


def catch_up_loads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the backlog in six-hour slices from the checkpoint; returns all appended rows."""
    tracking, job = _inputs(spark, folder)
    facts = warehouse_copy(spark, folder)
    ids = catch_up(tracking, job, facts)
    return facts.read_loads(ids)


def full_rebuild_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the whole fact table from the log and replace it; returns the new table."""
    tracking, job = _inputs(spark, folder)
    return full_rebuild(tracking, job, warehouse_copy(spark, folder))


def upsert_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the next load into the fact table by key; returns the whole merged table."""
    tracking, job = _inputs(spark, folder)
    return upsert(tracking, job, warehouse_copy(spark, folder))


def compact_fact_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse partial and repeated fact rows to one row per key; returns the compacted table."""
    return compact(warehouse_copy(spark, folder))
