"""Runnable jobs: each takes ``(spark, tables_dir)``, reads the named Parquet
tables it needs and returns the result DataFrame.  SQL constants beside a job
state the same result in plain SQL over those tables (used by the tests)."""
