"""The streamed ledger that forgets users on request, over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources.tables import PURGE_REQUESTS, STATEMENT_ROWS, read_table, table_path
from spendlens.sources.workspace import new_run_dir
from spendlens.streaming import erasure


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named table, a file or a folder, as a stream of its files."""
    files = spark.readStream.schema(read_table(spark, tables_dir, name).schema).option("recursiveFileLookup", "true")
    return files.parquet(table_path(tables_dir, name))


def stream_erase_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all statement lines but those that their users had erased."""
    run = new_run_dir(spark, "erase_users")
    return erasure.stream_erase_users(
        table_stream(spark, tables_dir, STATEMENT_ROWS), table_stream(spark, tables_dir, PURGE_REQUESTS),
        f"{run}/ledger", f"{run}/checkpoint")


STREAM_ERASE_USERS_SQL = """
WITH lines AS (SELECT DISTINCT ON (user_id, filename, line_no) *,
    nullif(regexp_replace(transaction_id, '^\\s+|\\s+$', '', 'g'), '') AS tid,
    regexp_replace(amount, '^\\s+|\\s+$', '', 'g') AS number FROM statement_rows),
valid AS (SELECT *, TRY_CAST(round(TRY_CAST(number AS DECIMAL(38,16)), 2) AS DECIMAL(18,2)) AS cents FROM lines
  WHERE regexp_replace(merchant, '^\\s+|\\s+$', '', 'g') <> '' AND regexp_full_match(number, '[+-]?[0-9]+(\\.[0-9]+)?')),
erased AS (SELECT user_id, max(requested_at) AS until FROM purge_requests GROUP BY user_id)
SELECT v.user_id, filename, line_no, tid AS transaction_id, cents AS amount, arrived_at
FROM valid v LEFT JOIN erased e ON v.user_id = e.user_id
WHERE cents IS NOT NULL AND (until IS NULL OR arrived_at > until)
QUALIFY row_number() OVER (PARTITION BY v.user_id, tid, CASE WHEN tid IS NULL THEN filename || chr(0) || line_no END
  ORDER BY arrived_at DESC, filename DESC, line_no) = 1
"""
