"""Named Parquet tables under one folder.

A deployment keeps each table as ``<root>/<name>.parquet`` (a file or a
folder of part files); every job takes ``root`` as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATEMENT_ROWS = "statement_rows"
LEDGER_ROWS = "ledger_rows"
BANK_USERS = "bank_users"
UPLOAD_LOG = "upload_log"
CLEAN_ROWS = "clean_rows"
PURGE_REQUESTS = "purge_requests"
LOOKUP_REQUESTS = "lookup_requests"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
