import datetime as dt
import uuid

from pyspark.sql import functions as F

from adfunnel.operators.synthetic import synthesize_events
from adfunnel.sources.tables import read_table


def _gen(spark, folder, partitions, n=20000, seed=5):
    job = read_table(spark, folder, "job")
    pubs = read_table(spark, folder, "master_publisher")
    if partitions:
        job, pubs = job.repartition(partitions), pubs.repartition(partitions + 1)
    return synthesize_events(spark, job, pubs, n, seed, dt.datetime(2024, 6, 1),
                             partitions=partitions)


def test_same_seed_same_rows_at_any_partitioning(spark, odd):
    a, b = _gen(spark, odd, 2), _gen(spark, odd, 9)
    assert a.count() == 20000
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert _gen(spark, odd, 2, seed=6).exceptAll(a).count() > 0


def test_shares_ids_and_times(spark, odd):
    df = _gen(spark, odd, 4).cache()
    n = df.count()
    assert df.select("create_time").distinct().count() == n
    shares = {r.custom_track: r["count"] / n for r in df.groupBy("custom_track").count().collect()}
    for stage, weight in (("click", .7), ("conversion", .1), ("qualified", .1), ("unqualified", .1)):
        assert abs(shares[stage] - weight) <= 0.01
    bids = {r.bid: r["count"] / n for r in df.groupBy("bid").count().collect()}
    assert set(bids) == {0, 1} and abs(bids[1] - 0.5) <= 0.01
    jobs = {r.id for r in read_table(spark, odd, "job").collect()}
    groups = {r.group_id for r in read_table(spark, odd, "job").collect()} - {None}
    pubs = {r.id for r in read_table(spark, odd, "master_publisher").collect()}
    for r in df.limit(500).collect():
        assert r.job_id in jobs and r.publisher_id in pubs and r.group_id in groups
        assert "2024-06-01 00:00:00" <= r.ts <= "2024-06-01 23:59:59"
        u = uuid.UUID(r.create_time)
        assert u.version == 1
        t = dt.datetime(1582, 10, 15) + dt.timedelta(microseconds=u.time // 10)
        assert t.strftime("%Y-%m-%d %H:%M:%S") == r.ts
    assert df.where(F.col("group_id").isNull()).count() == 0
