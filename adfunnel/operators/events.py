"""Cleaning the tracking log into funnel events.

The log is append-only and dirty: exact copies of an event are re-delivered
under the same ``create_time``, event time is text that may be unusable, and
the action column holds more than the four funnel stages. Every job that
counts events starts here.

Filters run before the de-duplication shuffle (copies are equal in every
column, so filtering commutes with it), and only the needed columns travel
through it. The shuffle is keyed by ``create_time``, which holds at most a few
copies, so it cannot skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.timeparse import (event_time, is_valid_ts, utc_date, utc_hour,
                                          valid_event_time)

# The four funnel stages, exactly as the tracking log writes them.
STAGES = ("click", "conversion", "qualified", "unqualified")
# Ids of the hourly key that default to 0 when the log leaves them NULL.
FILLED_IDS = ("publisher_id", "campaign_id", "group_id")
# The hourly key of the fact table.
HOUR_KEY = ("job_id", "date", "hour", "publisher_id", "campaign_id", "group_id")
# The log columns a funnel event carries besides its id and time.
FUNNEL_COLUMNS = ("job_id", "custom_track", "bid", "publisher_id", "campaign_id", "group_id")


def is_stage(stage_col: str = "custom_track") -> Column:
    """True when the action is exactly one of the funnel stages (case and spaces matter)."""
    return F.coalesce(F.col(stage_col).isin(*STAGES), F.lit(False))


def project_events(tracking: DataFrame, columns: Iterable[str] = FUNNEL_COLUMNS) -> DataFrame:
    """Keep only the named log columns."""
    return tracking.select(*columns)


def filter_has_job(df: DataFrame) -> DataFrame:
    """Drop events without a job."""
    return df.where(F.col("job_id").isNotNull())


def filter_stage(df: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Keep events whose action is exactly one of ``stages``."""
    return df.where(F.col("custom_track").isin(*stages))


def with_event_time(df: DataFrame, ts_col: str = "ts", known_valid: bool = False) -> DataFrame:
    """Add ``event_time`` (UTC TIMESTAMP), ``date`` and ``hour``; all NULL for unusable text.

    With ``known_valid`` the rows already passed ``is_valid_ts`` and the text is
    not checked again.
    """
    parsed = df.withColumn("event_time", valid_event_time(ts_col) if known_valid
                           else event_time(ts_col))
    return parsed.withColumns({"date": utc_date("event_time"), "hour": utc_hour("event_time")})


def distinct_events(df: DataFrame) -> DataFrame:
    """One row per ``create_time``.

    Re-delivered copies are equal in every column, so a plain ``distinct`` over
    a projection that includes ``create_time`` keeps exactly one of them. It
    plans as a keys-only hash aggregate, cheaper than keeping the first value
    of every other column, and its map-side step collapses copies inside each
    task before the shuffle, so even a copy group holding much of the log
    never lands whole in one task.
    """
    return df.distinct()


def dedupe_log(tracking: DataFrame) -> DataFrame:
    """The whole log with one row per ``create_time``, all columns unchanged."""
    return tracking.dropDuplicates(["create_time"])


def fill_ids(df: DataFrame, columns: Iterable[str] = FILLED_IDS) -> DataFrame:
    """Turn NULL publisher, campaign and group ids into 0, merging them with real 0s."""
    return df.fillna(0, subset=list(columns))


def fill_click_bids(df: DataFrame) -> DataFrame:
    """A click without a bid costs 0."""
    return df.fillna(0, subset=["bid"])


def clean_events(tracking: DataFrame, columns: Iterable[str] = FUNNEL_COLUMNS, *,
                 require_job: bool = True, stages_only: bool = False,
                 valid_ts_only: bool = True, where: Column | None = None,
                 prefilter: Column | None = None,
                 dedupe: bool = True, keep_ts: bool = False) -> DataFrame:
    """Distinct events with parsed time, optionally restricted.

    The output holds ``create_time``, the requested log ``columns``,
    ``event_time``, ``date`` and ``hour`` (plus the raw ``ts`` text with
    ``keep_ts``). ``where`` is an extra condition on the log columns and
    ``event_time``, applied before de-duplication (for time slices).
    ``prefilter`` is a condition on the raw log columns that keeps a superset
    of the wanted rows and can be pushed into the scan (see ``ts_text_bounds``).

    Only ``event_time`` travels through the de-duplication shuffle; ``date``
    and ``hour`` are derived from it afterwards, and Spark drops them when a
    job does not use them.
    """
    carried = [c for c in dict.fromkeys(columns) if c not in ("create_time", "ts")]
    df = tracking.select("create_time", "ts", *carried)
    if prefilter is not None:
        df = df.where(prefilter)
    if require_job:
        df = df.where(F.col("job_id").isNotNull())
    if stages_only:
        df = df.where(is_stage())
    if valid_ts_only:
        df = df.where(is_valid_ts("ts"))
        df = df.withColumn("event_time", valid_event_time("ts"))
    else:
        df = df.withColumn("event_time", event_time("ts"))
    if where is not None:
        df = df.where(where)
    if not keep_ts:
        df = df.drop("ts")
    if dedupe:
        df = distinct_events(df)
    return df.withColumns({"date": utc_date("event_time"), "hour": utc_hour("event_time")})


def ts_text_bounds(lo_text: str | None, hi_text: str | None) -> Column | None:
    """A scan-pushable bound on the raw ``ts`` text for a time slice ``(lo, hi]``.

    Usable event times are fixed-width ``yyyy-MM-dd HH:mm:ss`` text, which
    sorts like the times themselves, so ``lo_text < ts <= hi_text`` keeps every
    usable event of the slice (bounds given as whole-second text, ``lo`` rounded
    down). Parquet min/max statistics then skip row groups outside the slice.
    Unusable text that passes is removed later by the exact checks.
    """
    cond = None
    if lo_text is not None:
        cond = F.col("ts") > F.lit(lo_text)
    if hi_text is not None:
        upper = F.col("ts") <= F.lit(hi_text)
        cond = upper if cond is None else cond & upper
    return cond


def funnel_events(tracking: DataFrame, extra_columns: Iterable[str] = (),
                  dedupe: bool = True) -> DataFrame:
    """Funnel events: distinct events with a job, a valid ts and an exact stage.

    Pass ``dedupe=False`` only for a log that is already free of copies (such
    as the clean log written by the streaming de-duplication), which saves the
    de-duplication shuffle.
    """
    return clean_events(tracking, [*FUNNEL_COLUMNS, *extra_columns], stages_only=True,
                        dedupe=dedupe)


def distinct_event_types(tracking: DataFrame) -> DataFrame:
    """Distinct action values, NULL included, among events that carry a job."""
    return filter_has_job(tracking).select("custom_track").distinct()


def preview_rows(tracking: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the log, for a quick look."""
    return tracking.limit(n)
