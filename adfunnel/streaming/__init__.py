"""Structured Streaming jobs: continuous loads, hourly funnel, de-duplication and message ingest.

Every sink is written through ``foreachBatch`` into a manifest table whose
entry id is the micro-batch id, so a batch replayed after a failure replaces
its earlier attempt instead of adding to it; together with the query's
checkpoint folder a restart neither loses nor repeats rows.
"""
