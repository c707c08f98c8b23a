"""Named jobs over the domain tables: each takes ``(spark, data_dir)`` and
returns a DataFrame. Reference SQL beside a job states its result for tests."""
