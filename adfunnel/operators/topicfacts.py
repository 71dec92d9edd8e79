"""Hourly facts out of the keyed topic of warehouse rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.numeric import half_up_ratio
from adfunnel.operators.events import HOUR_KEY
from adfunnel.operators.messages import POSITION, is_json_object
from adfunnel.operators.reports import job_companies
from adfunnel.schemas import FACT_COLUMN_NAMES

IDS = ("job_id", "publisher_id", "campaign_id", "group_id")
#: Measures of the facts and the message fields that hold them.
COUNTS = {"click": "clicks", "conversion": "conversion", "qualified": "qualified_application",
          "unqualified": "disqualified_application"}
FIELDS = (*IDS, "dates", "hours", *COUNTS.values(), "spend_hour")


def newest_versions(topic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The newest readable message of every key, and the messages whose value is no JSON object."""
    text = F.when(F.is_valid_utf8("value"), F.col("value").cast("string"))
    keyed = (topic.where("key is not null").withColumn("text", text)
             .withColumn("ok", F.coalesce(is_json_object("text"), F.lit(False))))
    newest = F.max_by(F.struct(*POSITION, "timestamp", "value", "text"), F.struct("timestamp", "partition", "offset"))
    return (keyed.where("ok").groupBy("key").agg(newest.alias("m")).select("key", "m.*"),
            keyed.where("not ok").select(*POSITION, "timestamp", "key", "value"))


def typed_fields(messages: DataFrame) -> DataFrame:
    """``messages`` with the fields of the facts, and ``accepted``: whether the row's job, date and hour
    are there and every field that is there can be read."""
    parsed = F.from_json("text", ", ".join(f"`{name}` string" for name in FIELDS))
    rows = messages.withColumn("parsed", parsed)
    good = F.lit(True)

    def read(name: str, shape: str, value: Column) -> Column:
        nonlocal good
        field = F.trim(f"parsed.{name}")
        found = F.when(field.rlike(shape), value)
        good = good & (F.coalesce(field == "", F.lit(True)) | found.isNotNull())
        return found

    def text(name: str) -> Column:
        return F.trim(f"parsed.{name}")

    whole = {name: read(name, "^[0-9]+$", text(name).try_cast("long")) for name in (*IDS, "hours", *COUNTS.values())}
    date = read("dates", r"^\d{4}-\d{2}-\d{2}$", text("dates").try_cast("date"))
    spend = read("spend_hour", r"^[0-9]+(\.[0-9]*)?$", text("spend_hour").try_cast("decimal(28,8)"))
    accepted = good & whole["job_id"].isNotNull() & date.isNotNull() & F.coalesce(whole["hours"] <= 23, F.lit(False))
    return rows.select(
        *messages.columns, whole["job_id"].alias("job_id"), date.alias("date"), whole["hours"].cast("int").alias("hour"),
        *(F.coalesce(whole[name], F.lit(0)).alias(name) for name in IDS[1:]),
        *(whole[field].alias(name) for name, field in COUNTS.items()), spend.alias("spend_hour"), accepted.alias("accepted"))


def topic_facts(accepted: DataFrame, job: DataFrame, source: str = "Cassandra") -> DataFrame:
    """One row per hour and key of the accepted messages, stamped with the newest one's time."""
    sums = accepted.groupBy(*HOUR_KEY).agg(*(F.sum(name).alias(name) for name in (*COUNTS, "spend_hour")))
    stamp = accepted.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    rows = (sums.withColumn("bid_set", half_up_ratio(F.col("spend_hour"), F.col("click")))
            .withColumn("spend_hour", F.col("spend_hour").cast("double"))
            .join(job_companies(job), "job_id", "left")
            .withColumns({"Last_Updated_At": F.timestamp_micros(F.lit(stamp).cast("long")), "sources": F.lit(source)}))
    return rows.select(*FACT_COLUMN_NAMES)
