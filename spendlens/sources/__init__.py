"""Readers and writers: Parquet tables, statement CSV files, ledger snapshots."""
