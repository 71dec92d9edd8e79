"""Readers and writers: Parquet table folders, the fact-table layout, CSV, JDBC, Kafka, Cassandra."""
