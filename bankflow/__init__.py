"""bankflow: Spark-native ingestion, quality and analytics jobs for a bank's landing layer.

The package is organised by what the code does:

* ``functions``  -- column expressions (card last four, name normalisation, ISO-8601 parsing, ...)
* ``sources``    -- readers for feed files, Parquet landing tables and JDBC databases
* ``sinks``      -- table and JSON Lines writers
* ``operators``  -- DataFrame-to-DataFrame building blocks (lineage, checks, marks, audit,
                    reconciliation, silver/gold models, fraud signals, screening, sketches)
* ``plans``      -- end-to-end bronze ingestion runs with incremental marks, checks and audit
* ``streaming``  -- Structured Streaming versions of the card and transaction loads
* ``jobs``       -- ready-to-run jobs of ``(spark, tables_dir)`` over a folder of landing tables
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "jobs"]
