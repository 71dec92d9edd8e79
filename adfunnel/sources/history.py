"""The job dimension's history: a table of the changes that landed, and one of the versions they make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators.jobchanges import job_versions
from adfunnel.schemas import JOB_CHANGES_SCHEMA
from adfunnel.sources.facttable import ManifestTable

BUCKETS = 64


def merge_changes(landed: DataFrame, root: str) -> DataFrame:
    """Add changes to the history kept under ``root`` and return the whole history.

    A late change can split a version that seemed to last, so the versions of jobs in the buckets
    it touches are made anew from all their changes and replace the old ones in one commit. Changes
    that land twice count once, and a step that failed can be repeated.
    """
    spark: SparkSession = landed.sparkSession
    bucket = F.pmod(F.xxhash64("job_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
    landed.select(*JOB_CHANGES_SCHEMA.fieldNames(), bucket).write.mode("append").partitionBy("bucket").parquet(
        f"{root}/changes")
    touched = [str(row.bucket) for row in landed.select(bucket).distinct().collect()]
    versions = job_versions(landed.limit(0)).schema
    history = ManifestTable(spark, f"{root}/versions", versions)
    if touched:
        changes = spark.read.parquet(f"{root}/changes").where(F.col("bucket").isin(list(map(int, touched))))
        history.write_loads(job_versions(changes).select("*", bucket), "bucket", touched)
    return history.read()
