"""Property tests: column expressions agree with Python's own calendar and decimal arithmetic."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adfunnel.functions.numeric import half_up_ratio
from adfunnel.functions.timeparse import event_time, is_valid_ts
from adfunnel.session import work_dir
from adfunnel.sources.facttable import ManifestTable
from adfunnel.streaming.sinks import ChangelogSink

digits = st.integers(min_value=0, max_value=99)
stamp_text = st.builds(
    lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
    st.integers(min_value=1, max_value=9999), digits, digits, digits, digits, digits)
noise = st.text(alphabet="0123456789-: TZ/.", min_size=0, max_size=22)


def python_valid(text):
    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    return len(text) == 19


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(stamp_text, noise), min_size=50, max_size=200))
def test_ts_validity_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "ts string")
    rows = df.select("ts", is_valid_ts("ts").alias("ok"),
                     F.unix_seconds(event_time("ts")).alias("s")).collect()
    for r in rows:
        assert r.ok == python_valid(r.ts), r.ts
        if r.ok:
            want = dt.datetime.strptime(r.ts, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
            assert r.s == int(want.timestamp())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=10**9),
                          st.integers(min_value=1, max_value=10**6)), min_size=20, max_size=100))
def test_half_up_ratio_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.x for r in df.select(half_up_ratio(F.col("n"), F.col("d")).alias("x")).collect()]
    for (n, d), x in zip(pairs, got):
        want = (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert x == float(want)


def test_replayed_batch_replaces_itself(spark):
    schema = "k string, v long"
    sink = ChangelogSink(spark, work_dir(spark, "changelog"),
                         spark.createDataFrame([], schema).schema)
    sink.write(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    sink.write(spark.createDataFrame([("a", 5)], schema), 1)
    sink.write(spark.createDataFrame([("a", 5)], schema), 1)
    assert sink.read().count() == 3
    latest = {r.k: r.v for r in sink.latest(["k"]).collect()}
    assert latest == {"a": 5, "b": 2}
    sink.fold(["k"], most=2)
    assert len(sink.table.loads()) == 1 and sink.read().count() == 2
    sink.write(spark.createDataFrame([("a", 5)], schema), 1)
    assert sink.read().count() == 2
    sink.write(spark.createDataFrame([("b", 9)], schema), 2)
    assert {r.k: r.v for r in sink.latest(["k"]).collect()} == {"a": 5, "b": 9}
    table = ManifestTable(spark, work_dir(spark, "entries"), spark.createDataFrame([], schema).schema)
    assert table.read().count() == 0


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=27 * 24), min_size=1, max_size=3, unique=True))
def test_loads_split_anywhere_sum_to_one_load(spark, data_dir, hours):
    import os

    from adfunnel.operators import warehouse as wh
    from adfunnel.plans import loads
    from adfunnel.sources.facttable import FactTable
    from adfunnel.sources.tables import read_table
    folder = os.path.join(data_dir, "sf0.001")
    tracking, job = read_table(spark, folder, "tracking"), read_table(spark, folder, "job")
    whole = FactTable(spark, work_dir(spark, "whole"))
    loads.run_load(tracking, job, whole, "all", None)
    split = FactTable(spark, work_dir(spark, "split"))
    start = dt.datetime(2024, 5, 1)
    bounds = [dt.datetime(1998, 1, 1)] + [start + dt.timedelta(hours=h) for h in sorted(hours)]
    for lo, hi in zip(bounds, bounds[1:]):
        loads.load_window(tracking, job, split, lo, hi)
    loads.incremental_load(tracking, job, split)
    a = whole.read().agg(F.sum("click"), F.sum("conversion"), F.sum("qualified"),
                         F.sum("unqualified"), F.sum("spend_hour")).first()
    b = split.read().agg(F.sum("click"), F.sum("conversion"), F.sum("qualified"),
                         F.sum("unqualified"), F.sum("spend_hour")).first()
    assert tuple(a) == tuple(b)
    merged = wh.compact_facts(split.read()).drop("Last_Updated_At")
    one = whole.read().drop("Last_Updated_At")
    assert merged.exceptAll(one).count() == 0 and one.exceptAll(merged).count() == 0
