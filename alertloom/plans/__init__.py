"""Batch jobs that ingest the feed and maintain the stored tables.

Every job is called as `job(spark, data_dir)` and returns a DataFrame. Jobs that write tables
take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. No job
modifies its input. A .sql file named after a job contains the equivalent DuckDB query.
"""
