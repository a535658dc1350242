"""Ready-to-run jobs that read a data directory containing one ``<name>.parquet`` per input table.

Every job takes ``(spark, data_dir)`` and returns its result. Jobs that write tables use a new lake
in the shared directory by default. To let a job resume or overwrite its tables across runs, set
``spark.tillflow.jobLake`` to a dedicated lake path.

Each module has a companion ``<module>_sql`` with equivalent DuckDB reference queries, and the tests
compare their results.
"""
