"""Named jobs. Each reads its input tables from a folder and returns a DataFrame.

Every job ``name(spark, folder)`` reads the Parquet tables it needs from
``folder`` (``<folder>/<table>.parquet``) and returns a lazy DataFrame; the
caller decides whether to collect, show or write it. Where a job's result can
be stated in SQL, the module also holds that SQL as a constant, written for
DuckDB over the same tables, which the tests use as an independent check.
"""
