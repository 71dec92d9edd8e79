"""Erasing users from a small made-up log."""

from adfunnel.operators.erasure import erase_users
from adfunnel.session import work_dir
from adfunnel.sources.facttable import ManifestTable

SCHEMA = "create_time string, id string, uid string"


def test_erased_users_leave_with_their_unnamed_rows(spark):
    rows = [("1", "s", "ann"), ("2", "s", None), ("3", "s", "bob"), ("3", "s", "bob"), ("4", None, None),
            ("5", "t", None), ("6", None, "ann"), ("7", "t", "Ann")]
    log = ManifestTable(spark, work_dir(spark, "log"), spark.createDataFrame([], SCHEMA).schema)
    log.write_load(spark.createDataFrame(rows[:4], SCHEMA), "a")
    log.write_load(spark.createDataFrame(rows[4:], SCHEMA), "b")
    requests = spark.createDataFrame([("ann",), ("ann",), (None,), ("nobody",)], "uid string")
    erased = erase_users(log, requests)
    assert erased.rows == 3 and len(erased.superseded) == 2
    left = [("3", "s", "bob"), ("3", "s", "bob"), ("4", None, None), ("5", "t", None), ("7", "t", "Ann")]
    assert sorted(map(tuple, log.read().collect()), key=str) == sorted(left, key=str)
    assert erase_users(log, requests).rows == 0 and log.read().count() == 5
    everyone = spark.createDataFrame([("bob",), ("Ann",)], "uid string")
    assert erase_users(log, everyone).rows == 4 and log.read().count() == 1


def test_nothing_to_erase_from(spark):
    log = ManifestTable(spark, work_dir(spark, "log"), spark.createDataFrame([], SCHEMA).schema)
    assert erase_users(log, spark.createDataFrame([("ann",)], "uid string")) == (0, [])
