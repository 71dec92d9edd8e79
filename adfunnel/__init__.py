"""adfunnel: hourly recruitment-advertising funnel facts on Apache Spark.

The package turns a raw web tracking log into hourly funnel facts (clicks,
average bid, spend, conversions, qualified and unqualified applications per
job, publisher, campaign and group), loads them into a warehouse fact table in
batch or with Structured Streaming, and converts warehouse rows to and from
keyed JSON messages.

Layout:
  functions/  column expressions (time parsing, time-based ids, rounding, JSON)
  operators/  DataFrame -> DataFrame building blocks
  sources/    readers, writers and the fact-table folder layout
  plans/      complete jobs over a folder of tables, one function per job
  streaming/  Structured Streaming jobs

Importing the package creates no Spark session.
"""

__version__ = "0.1.0"
