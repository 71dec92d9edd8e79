"""Complete jobs over a folder of tables.

Each public function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<name>.parquet`` and returns a DataFrame. Jobs that write also take
their output location from the session's shared checkpoint folder, or from
explicit arguments in the lower-level functions they call. Files ``*.sql``
beside a module state the same result in plain SQL over tables registered
under their names; the test suite runs them on DuckDB as an independent check.
"""
