"""The named jobs.

Each job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads the
raw tables from ``data_dir`` (one ``<table>.parquet`` per table). Where a job's
result can be stated exactly in SQL, the module holds that SQL as a constant
named after what it computes; the tests run it in DuckDB over the same tables
and compare.
"""
