"""Ready-to-run jobs over a folder of landing tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the Parquet landing
tables it needs from ``tables_dir`` and returns its result lazily. Where a job's result can
be stated in SQL, the module keeps that statement beside it as a ``*_SQL`` constant, written
for DuckDB over the same tables (one view per table name); the tests compare the two.
"""
