"""Declared schemas of the funnel's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The tracking log's 29 columns in the log's own order.
TRACKING_COLUMNS = [
    ("create_time", T.StringType()), ("bid", T.IntegerType()), ("bn", T.StringType()),
    ("campaign_id", T.LongType()), ("cd", T.IntegerType()), ("custom_track", T.StringType()),
    ("de", T.StringType()), ("dl", T.StringType()), ("dt", T.StringType()),
    ("ed", T.StringType()), ("ev", T.IntegerType()), ("group_id", T.LongType()),
    ("id", T.StringType()), ("job_id", T.LongType()), ("md", T.StringType()),
    ("publisher_id", T.LongType()), ("rl", T.StringType()), ("sr", T.StringType()),
    ("ts", T.StringType()), ("tz", T.IntegerType()), ("ua", T.StringType()),
    ("uid", T.StringType()), ("utm_campaign", T.StringType()), ("utm_content", T.StringType()),
    ("utm_medium", T.StringType()), ("utm_source", T.StringType()), ("utm_term", T.StringType()),
    ("v", T.IntegerType()), ("vp", T.StringType()),
]
TRACKING_SCHEMA = T.StructType([T.StructField(n, t, n != "create_time") for n, t in TRACKING_COLUMNS])

# The visit log holds ten of the tracking log's columns.
VISIT_SCHEMA = T.StructType([TRACKING_SCHEMA[name] for name in (
    "create_time", "bid", "campaign_id", "custom_track", "group_id", "id", "job_id", "publisher_id", "ts", "uid")])

# The hourly fact table, in warehouse column order.
FACT_COLUMNS = [
    ("job_id", T.LongType()), ("date", T.DateType()), ("hour", T.IntegerType()),
    ("publisher_id", T.LongType()), ("company_id", T.LongType()), ("campaign_id", T.LongType()),
    ("group_id", T.LongType()), ("unqualified", T.LongType()), ("qualified", T.LongType()),
    ("conversion", T.LongType()), ("click", T.LongType()), ("bid_set", T.DoubleType()),
    ("spend_hour", T.DoubleType()), ("Last_Updated_At", T.TimestampType()),
    ("sources", T.StringType()),
]
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FACT_COLUMNS])
FACT_COLUMN_NAMES = [n for n, _ in FACT_COLUMNS]

# The 28 text columns of the warehouse's CSV export, in file order.
EXPORT_COLUMNS = [
    "id", "created_by", "created_date", "last_modified_by", "last_modified_date", "is_active",
    "dates", "hours", "disqualified_application", "qualified_application", "company_id",
    "group_id", "campaign_id", "publisher_id", "job_id", "user_id", "bid_set", "clicks",
    "spend_hour", "invalid_clicks", "expired_clicks", "impressions", "feed_id", "sources",
    "est_time", "est_date", "est_created_date", "conversion",
]
EXPORT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in EXPORT_COLUMNS])

# The 16 export fields that consumers read back from a message value.
MESSAGE_FIELDS = [
    "id", "created_date", "last_modified_date", "is_active", "dates", "hours", "company_id",
    "group_id", "campaign_id", "publisher_id", "job_id", "bid_set", "clicks", "spend_hour",
    "feed_id", "sources",
]
MESSAGE_FIELDS_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in MESSAGE_FIELDS])

# The shape of a batch read from a message topic.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

JOB_CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("job_id", T.LongType()),
    T.StructField("op", T.StringType()), T.StructField("changed_at", T.TimestampType()),
    T.StructField("company_id", T.LongType()), T.StructField("group_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()), T.StructField("status", T.StringType())])
