import datetime as dt
import uuid

from pyspark.sql import functions as F

from adfunnel.functions.numeric import half_up_ratio
from adfunnel.functions.timeparse import event_date, event_hour, event_time, is_valid_ts, uuid_v1_arrival


def test_valid_ts_shapes(spark):
    cases = [("2024-05-01 00:00:00", True), ("2024-02-29 23:59:59", True),
             ("2024-02-30 12:00:00", False), ("2024-05-07 24:10:00", False),
             ("0000-00-00 00:00:00", False), ("2024-05-01T00:00:00Z", False),
             ("1714616864", False), ("", False), ("N/A", False), ("null", False), (None, False),
             (" 2024-05-01 00:00:00", False), ("2024-5-1 00:00:00", False),
             ("2024-05-01 00:00:60", False)]
    df = spark.createDataFrame(cases, "ts string, ok boolean")
    got = df.select("ok", is_valid_ts("ts").alias("v"), event_time("ts").alias("t"),
                    event_date("ts").alias("d"), event_hour("ts").alias("h")).collect()
    for r in got:
        assert r.v == r.ok
        assert (r.t is not None) == r.ok and (r.d is not None) == r.ok and (r.h is not None) == r.ok


def test_event_time_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2024-03-10 02:30:00",)], "ts string").select(
            F.unix_seconds(event_time("ts")).alias("s"), event_hour("ts").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.s == int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp())
    assert row.h == 2


def test_uuid_arrival_matches_python(spark):
    ids = [str(uuid.uuid1(node=i, clock_seq=i)) for i in range(50)] + ["not-a-uuid", str(uuid.uuid4())]
    df = spark.createDataFrame([(i,) for i in ids], "u string")
    got = {r.u: r.a for r in df.select("u", F.unix_micros(uuid_v1_arrival("u")).alias("a")).collect()}
    for text in ids[:50]:
        u = uuid.UUID(text)
        want = (u.time - 0x01B21DD213814000) // 10
        assert got[text] == want
    assert got["not-a-uuid"] is None and got[ids[-1]] is None


def test_half_up_ratio_ties(spark):
    df = spark.createDataFrame([(23, 40), (2, 3), (1, 0), (None, 2), (1, 8), (5, 8)], "n long, d long")
    got = [r.x for r in df.select(half_up_ratio(F.col("n"), F.col("d")).alias("x")).collect()]
    assert got == [0.58, 0.67, None, None, 0.13, 0.63]
