import json
import os

from pyspark.sql import functions as F
from adfunnel.plans import streams
from adfunnel.schemas import EXPORT_COLUMNS
from adfunnel.sources.tables import read_table


def test_export_csv_has_28_columns_and_distinct_ids(spark, sf001):
    from adfunnel.plans import warehouse
    out = warehouse.export_fact_csv(spark, sf001)
    assert out.columns == EXPORT_COLUMNS
    facts = read_table(spark, sf001, "events_etl")
    assert out.count() == facts.count()
    assert out.select("id").distinct().count() == facts.count()
    row = out.where(F.col("bid_set").isNotNull()).first()
    assert len(row.bid_set.split(".")[1]) == 4
    assert row.is_active == "1" and row.created_by is None


def test_published_fact_messages(spark, sf001):
    out = streams.stream_publish_facts(spark, sf001).collect()
    facts = read_table(spark, sf001, "events_etl")
    assert len(out) == facts.count()
    one = json.loads(out[0].value)
    assert one["sources"] == "Cassandra"
    assert len(one["Last_Updated_At"]) == len("2024-05-01 05:59:59.000000")
    assert out[0].key.count(":") == 5


def test_export_then_typing_round_trips_the_facts(spark, data_dir):
    from adfunnel.operators import exports
    from adfunnel.plans import warehouse
    folder = os.path.join(data_dir, "odd")
    typed = exports.type_fact_export(warehouse.export_fact_csv(spark, folder))
    assert typed.where(F.size("bad_fields") > 0).count() == 0
    back = typed.select(
        "job_id", F.col("dates").alias("date"), F.col("hours").alias("hour"), "publisher_id",
        "company_id", "campaign_id", "group_id",
        F.col("disqualified_application").cast("long").alias("unqualified"),
        F.col("qualified_application").cast("long").alias("qualified"),
        F.col("conversion").cast("long").alias("conversion"),
        F.col("clicks").cast("long").alias("click"),
        F.col("bid_set").cast("double").alias("bid_set"),
        F.col("spend_hour").cast("double").alias("spend_hour"),
        F.col("created_date").alias("Last_Updated_At"), "sources")
    facts = read_table(spark, folder, "events_etl").withColumn(
        "bid_set", F.round("bid_set", 4)).withColumn("spend_hour", F.round("spend_hour", 4))
    assert back.exceptAll(facts).count() == 0 and facts.exceptAll(back).count() == 0
