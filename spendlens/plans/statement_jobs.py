"""Jobs over uploaded statement lines (``statement_rows``) and the ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import comparisons, merge, statements
from spendlens.sources.ledger_store import write_ledger
from spendlens.sources.snapshots import write_snapshot
from spendlens.sources.statement_files import load_statement_files, write_clean_csv
from spendlens.sources.tables import (
    BANK_USERS, LEDGER_ROWS, LOOKUP_REQUESTS, PURGE_REQUESTS, STATEMENT_ROWS, UPLOAD_LOG, read_table,
)
from spendlens.sources.workspace import new_run_dir


def lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Statement lines with re-delivered copies removed: key and ``columns``, or all columns.

    Copies agree in every column, so columns that a job does not use are left out
    before the shuffle that removes copies, and are never read.
    """
    raw = read_table(spark, tables_dir, STATEMENT_ROWS)
    return statements.statement_lines(raw.select(*statements.LINE_KEY, *columns) if columns else raw)


# Statement lines with copies removed, shared by the SQL below.
_LINES_SQL = """
WITH lines AS (SELECT DISTINCT ON (user_id, filename, line_no) * FROM statement_rows)
"""
_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _strip(c: str) -> str:
    return _STRIP.format(c=c)


def read_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.read_statements(lines(spark, tables_dir, *statements.STATEMENT_COLUMNS))


READ_STATEMENTS_SQL = _LINES_SQL + """
SELECT user_id, 'up_' || substring(sha256(user_id || '/' || filename), 1, 32) AS upload_id, filename,
  line_no AS row_seq, transaction_id, transaction_date, "timestamp", description, merchant, amount, currency,
  payment_method, is_credit, category, is_amount_anomaly, is_frequency_anomaly, is_merchant_anomaly
FROM lines
"""


def load_inbox(spark: SparkSession, inbox: str, refused: str, pattern: str = "*") -> DataFrame:
    """The lines of every usable file in an inbox whose files differ in their columns' order, names and number.

    Empty text counts as no value.  Files without a required column are written to
    the folder ``refused`` with all that they lack; they don't affect the others.
    """
    found = load_statement_files(spark, inbox, pattern=pattern)
    found.refused.write.mode("errorifexists").parquet(refused)
    values = [F.nullif(F.col(c), F.lit("")).alias(c) for c in statements.STATEMENT_COLUMNS]
    return found.lines.select("user_id", "filename", "row_seq", *values)


def check_statement_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.check_statement_columns(lines(spark, tables_dir, *statements.REQUIRED_COLUMNS))


CHECK_STATEMENT_COLUMNS_SQL = _LINES_SQL + """
, c AS (
  SELECT user_id, filename,
    list_filter([CASE WHEN count(transaction_id) = 0 THEN 'transaction_id' END,
                 CASE WHEN count(transaction_date) = 0 THEN 'transaction_date' END,
                 CASE WHEN count(amount) = 0 THEN 'amount' END,
                 CASE WHEN count(merchant) = 0 THEN 'merchant' END,
                 CASE WHEN count(description) = 0 THEN 'description' END], lambda x: x IS NOT NULL) AS missing
  FROM lines GROUP BY user_id, filename)
SELECT user_id, filename, missing, len(missing) = 0 AS ok FROM c
"""


def fill_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.fill_transaction_ids(lines(spark, tables_dir, "transaction_id"))


FILL_TRANSACTION_IDS_SQL = _LINES_SQL + f"""
SELECT user_id, filename, line_no,
  CASE WHEN coalesce({_strip('transaction_id')}, '') = ''
       THEN 'txn_' || substring(sha256(user_id || chr(31) || filename || chr(31) || CAST(line_no AS VARCHAR)), 1, 12)
       ELSE {_strip('transaction_id')} END AS transaction_id,
  coalesce({_strip('transaction_id')}, '') = '' AS id_generated
FROM lines
"""


def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.duplicate_ids(lines(spark, tables_dir, "transaction_id"))


DUPLICATE_IDS_SQL = _LINES_SQL + f"""
, k AS (SELECT user_id, filename, line_no, {_strip('transaction_id')} AS transaction_id FROM lines
        WHERE coalesce({_strip('transaction_id')}, '') <> '')
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY user_id, filename, transaction_id) AS occurrences FROM k)
WHERE occurrences > 1
"""


def dedupe_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.dedupe_first(lines(spark, tables_dir, *statements.STATEMENT_COLUMNS))


DEDUPE_FIRST_SQL = _LINES_SQL + f"""
, r AS (SELECT *, {_strip('transaction_id')} AS tid,
          row_number() OVER (PARTITION BY user_id, filename,
             CASE WHEN coalesce({_strip('transaction_id')}, '') <> '' THEN {_strip('transaction_id')} END,
             CASE WHEN coalesce({_strip('transaction_id')}, '') = '' THEN line_no END ORDER BY line_no) AS rn
        FROM lines)
SELECT user_id, filename, line_no, tid AS transaction_id, transaction_date, "timestamp", description, merchant,
  amount, currency, payment_method, is_credit, category, is_amount_anomaly, is_frequency_anomaly, is_merchant_anomaly
FROM r WHERE rn = 1
"""


def coerce_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.coerce_dates(lines(spark, tables_dir, "transaction_date", "timestamp"))


COERCE_DATES_SQL = _LINES_SQL + f"""
, p AS (
  SELECT user_id, filename, line_no,
    coalesce(try_strptime({_strip('transaction_date')}, '%Y-%m-%d'),
             try_strptime({_strip('transaction_date')}, '%Y-%m-%d %H:%M:%S'),
             try_strptime({_strip('transaction_date')}, '%d/%m/%Y')) AS d,
    coalesce(try_strptime({_strip('"timestamp"')}, '%Y-%m-%d %H:%M:%S'),
             try_strptime({_strip('"timestamp"')}, '%Y-%m-%dT%H:%M:%S')) AS t
  FROM lines)
SELECT user_id, filename, line_no, coalesce(d, TIMESTAMP '2025-07-31 00:00:00') AS transaction_date,
  coalesce(t, d, TIMESTAMP '2025-07-31 00:00:00') AS "timestamp", d IS NOT NULL AS date_valid, t IS NOT NULL AS has_time
FROM p
"""

# First failed check of a line, shared by the SQL below.
_REASON_SQL = f"""
  CASE WHEN coalesce({_strip('amount')}, '') = '' THEN 'Missing or invalid amount'
       WHEN coalesce({_strip('merchant')}, '') = '' THEN 'Missing merchant name'
       WHEN NOT regexp_full_match({_strip('amount')}, '[+-]?[0-9]+(\\.[0-9]+)?')
         THEN 'could not convert string to float: ''' || amount || ''''
  END"""
_AMOUNT_SQL = f"CAST(round(CAST({_strip('amount')} AS DECIMAL(38,16)), 2) AS DECIMAL(18,2))"


def validate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every line and keep the rejected ones, as they arrived, in a table of their own."""
    raw = lines(spark, tables_dir)
    judged = statements.validate_rows(raw)
    rejected = judged.where("reject_reason is not null").select(*statements.LINE_KEY, "reject_reason")
    write_snapshot(raw.join(rejected, list(statements.LINE_KEY)), new_run_dir(spark, "rejected_lines"))
    return judged


VALIDATE_ROWS_SQL = _LINES_SQL + f"""
SELECT user_id, filename, line_no, reason AS reject_reason,
  CASE WHEN reason IS NULL THEN {_AMOUNT_SQL} END AS amount_value
FROM (SELECT *, {_REASON_SQL} AS reason FROM lines)
"""


def conform_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.conform_ledger(lines(spark, tables_dir, *statements.STATEMENT_COLUMNS))


def _flag_sql(c: str) -> str:
    return f"coalesce(lower({_strip(c)}) IN ('true', 't', 'yes', 'y', '1'), false)"


def _blank_null_sql(c: str) -> str:
    return f"nullif({_strip(c)}, '')"


CONFORM_LEDGER_SQL = _LINES_SQL + f"""
SELECT user_id, filename, line_no, {_strip('merchant')} AS merchant, coalesce({_strip('description')}, '') AS description,
  {_AMOUNT_SQL} AS amount, coalesce({_blank_null_sql('currency')}, 'EUR') AS currency,
  {_blank_null_sql('payment_method')} AS payment_method, {_flag_sql('is_credit')} AS is_credit,
  {_blank_null_sql('category')} AS category, {_flag_sql('is_amount_anomaly')} AS is_amount_anomaly,
  {_flag_sql('is_frequency_anomaly')} AS is_frequency_anomaly, {_flag_sql('is_merchant_anomaly')} AS is_merchant_anomaly
FROM (SELECT *, {_REASON_SQL} AS reason FROM lines) WHERE reason IS NULL
"""


def resolve_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.resolve_category(lines(spark, tables_dir, "category"))


RESOLVE_CATEGORY_SQL = _LINES_SQL + f"""
SELECT user_id, filename, line_no, coalesce({_blank_null_sql('category')}, 'Other') AS category,
  CASE WHEN {_blank_null_sql('category')} IS NULL THEN 'default' ELSE 'given' END AS category_source,
  CASE WHEN {_blank_null_sql('category')} IS NULL THEN CAST(0.0 AS DOUBLE) END AS prediction_confidence
FROM lines
"""


def normalize_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.normalize_descriptions(lines(spark, tables_dir, "description"))


def normalize_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.normalize_merchants(lines(spark, tables_dir, "merchant"))


NORMALIZE_MERCHANTS_SQL = _LINES_SQL + """
SELECT user_id, filename, line_no,
  regexp_replace(regexp_replace(lower(merchant), '[^a-z\\s]', '', 'g'), '^\\s+|\\s+$', '', 'g') AS merchant_norm
FROM lines
"""


def upload_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every uploaded file and record the audit rows as a new table snapshot."""
    uploaded = lines(spark, tables_dir, "transaction_id", "amount", "merchant")
    audit = merge.upload_audit(uploaded, read_table(spark, tables_dir, LEDGER_ROWS))
    return write_snapshot(audit, new_run_dir(spark, "upload_audit"))


UPLOAD_AUDIT_SQL = _LINES_SQL + f"""
, k AS (
  SELECT *, {_REASON_SQL} AS reason, {_strip('transaction_id')} AS tid FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, filename,
             CASE WHEN coalesce({_strip('transaction_id')}, '') <> '' THEN {_strip('transaction_id')} END,
             CASE WHEN coalesce({_strip('transaction_id')}, '') = '' THEN line_no END ORDER BY line_no) AS rn
    FROM lines) WHERE rn = 1),
m AS (SELECT k.*, l.user_id AS owner FROM k LEFT JOIN ledger_rows l ON l.transaction_id = k.tid),
e AS (SELECT user_id, filename, string_agg('Row ' || CAST(line_no - 1 AS VARCHAR) || ': ' || reason, '; ' ORDER BY line_no) AS msg
      FROM (SELECT *, row_number() OVER (PARTITION BY user_id, filename ORDER BY line_no) AS r
            FROM k WHERE reason IS NOT NULL) WHERE r <= 10 GROUP BY user_id, filename),
a AS (
  SELECT user_id, filename, count(*) AS num_transactions, count(reason) AS rejected,
    count(*) FILTER (WHERE reason IS NULL AND owner = user_id) AS updated,
    count(*) FILTER (WHERE reason IS NULL AND owner <> user_id) AS "foreign",
    count(*) FILTER (WHERE reason IS NULL AND owner IS NULL) AS inserted
  FROM m GROUP BY user_id, filename)
SELECT a.*, CASE WHEN updated + "foreign" + inserted = 0 THEN 'failed' ELSE 'completed' END AS status,
  substring(e.msg, 1, 1000) AS error_message
FROM a LEFT JOIN e USING (user_id, filename)
"""


def resolve_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies need no shuffle of their own: of all rows with an id in a file only one is taken, a first line.
    uploaded = read_table(spark, tables_dir, STATEMENT_ROWS).select(
        *statements.LINE_KEY, "arrived_at", "transaction_id", "amount", "merchant")
    return merge.resolve_id_collisions(uploaded, read_table(spark, tables_dir, LEDGER_ROWS))


def upsert_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the uploads into the ledger and write the result as a new snapshot."""
    uploaded = lines(spark, tables_dir, "arrived_at", "transaction_id", "amount", "merchant", "category")
    merged = merge.upsert_transactions(uploaded, read_table(spark, tables_dir, LEDGER_ROWS))
    return write_snapshot(merged, new_run_dir(spark, "ledger"))


def register_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register every uploading user and write the updated user table as a new snapshot."""
    uploaded = read_table(spark, tables_dir, STATEMENT_ROWS)
    users = merge.register_users(read_table(spark, tables_dir, BANK_USERS), uploaded)
    return write_snapshot(users, new_run_dir(spark, "bank_users")).drop("id")


REGISTER_USERS_SQL = """
SELECT user_id, email, CAST(created_at AS TIMESTAMP) AS created_at, false AS is_new FROM bank_users
UNION ALL
SELECT DISTINCT s.user_id, s.user_id || '@example.com', TIMESTAMP '2025-07-31 00:00:00', true
FROM statement_rows s WHERE s.user_id NOT IN (SELECT user_id FROM bank_users)
"""


def purge_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase requested users' ledger rows and uploads (new snapshots of both tables,
    user table unchanged) and report what went per request."""
    requests = read_table(spark, tables_dir, PURGE_REQUESTS)
    ledger = read_table(spark, tables_dir, LEDGER_ROWS)
    uploads = read_table(spark, tables_dir, UPLOAD_LOG)
    users = read_table(spark, tables_dir, BANK_USERS)
    report = write_snapshot(merge.purge_report(requests, ledger, uploads, users), new_run_dir(spark, "purge_report"))
    run = new_run_dir(spark, "purge")
    write_ledger(merge.without_users(ledger, requests), f"{run}/{LEDGER_ROWS}")
    write_snapshot(merge.without_users(uploads, requests), f"{run}/{UPLOAD_LOG}")
    return report


PURGE_USERS_SQL = """
SELECT r.request_id, r.user_id,
  (SELECT count(*) FROM ledger_rows l WHERE l.user_id = r.user_id) AS ledger_removed,
  (SELECT count(*) FROM upload_log u WHERE u.user_id = r.user_id) AS uploads_removed,
  EXISTS (SELECT 1 FROM bank_users b WHERE b.user_id = r.user_id) AS user_kept
FROM purge_requests r
"""


def lookup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.lookup_transactions(read_table(spark, tables_dir, LOOKUP_REQUESTS),
                                     read_table(spark, tables_dir, LEDGER_ROWS))


LOOKUP_TRANSACTIONS_SQL = """
SELECT r.request_id, r.transaction_id, l.transaction_id IS NOT NULL AS found, l.user_id, l.amount, l.merchant
FROM lookup_requests r LEFT JOIN ledger_rows l ON l.transaction_id = r.transaction_id
"""


def reconcile_upload_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.reconcile_upload_counts(read_table(spark, tables_dir, UPLOAD_LOG),
                                         read_table(spark, tables_dir, LEDGER_ROWS))


RECONCILE_UPLOAD_COUNTS_SQL = """
SELECT u.upload_id, u.user_id, CAST(u.num_transactions AS BIGINT) AS num_transactions,
  coalesce(c.n, 0) AS ledger_count, u.num_transactions - coalesce(c.n, 0) AS difference
FROM upload_log u LEFT JOIN (SELECT upload_id, count(*) AS n FROM ledger_rows GROUP BY upload_id) c USING (upload_id)
WHERE u.status = 'completed'
"""


def ledger_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.ledger_orphans(read_table(spark, tables_dir, LEDGER_ROWS),
                                read_table(spark, tables_dir, BANK_USERS),
                                read_table(spark, tables_dir, UPLOAD_LOG))


LEDGER_ORPHANS_SQL = """
SELECT * FROM (
  SELECT id, transaction_id, user_id, upload_id,
    user_id NOT IN (SELECT user_id FROM bank_users WHERE user_id IS NOT NULL) AS missing_user,
    upload_id IS NOT NULL AND upload_id NOT IN (SELECT upload_id FROM upload_log WHERE upload_id IS NOT NULL) AS missing_upload
  FROM ledger_rows) WHERE missing_user OR missing_upload
"""


def upload_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.upload_status(read_table(spark, tables_dir, UPLOAD_LOG))


UPLOAD_STATUS_SQL = """
SELECT upload_id, user_id, filename, upload_date, num_transactions, status, error_message,
  categorization_completed, anomaly_detection_completed,
  CASE status WHEN 'completed' THEN 100 WHEN 'processing' THEN 50 ELSE 0 END AS progress
FROM upload_log
"""


def clean_statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every statement line and write one cleaned, headered CSV file per uploaded file."""
    cleaned = statements.clean_statements(lines(spark, tables_dir, *statements.STATEMENT_COLUMNS))
    write_clean_csv(cleaned, new_run_dir(spark, "clean_csv"))
    return cleaned


def transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.transaction_history(
        lines(spark, tables_dir, "arrived_at", "transaction_id", "merchant", "amount"))


TRANSACTION_HISTORY_SQL = _LINES_SQL + f"""
, v AS (SELECT user_id, filename, line_no, arrived_at, {_strip('transaction_id')} AS tid, {_strip('merchant')} AS merchant,
    CAST(round(CAST({_strip('amount')} AS DECIMAL(38,16)), 2) AS DECIMAL(18,2)) AS amount
  FROM lines
  WHERE coalesce({_strip('transaction_id')}, '') <> '' AND coalesce({_strip('merchant')}, '') <> ''
    AND regexp_full_match(coalesce({_strip('amount')}, ''), '[+-]?[0-9]+(\\.[0-9]+)?')),
f AS (SELECT DISTINCT ON (user_id, filename, tid) * FROM v ORDER BY user_id, filename, tid, line_no),
c AS (SELECT *, CASE WHEN lag(amount) OVER w = amount AND lag(merchant) OVER w = merchant THEN 0 ELSE 1 END AS new
      FROM f WINDOW w AS (PARTITION BY user_id, tid ORDER BY arrived_at, filename)),
n AS (SELECT *, sum(new) OVER (PARTITION BY user_id, tid ORDER BY arrived_at, filename) AS version FROM c),
g AS (SELECT user_id, tid, CAST(version AS INT) AS version, amount, merchant, min(arrived_at) AS valid_from, count(*) AS files
      FROM n GROUP BY ALL)
SELECT user_id, tid AS transaction_id, version, amount, merchant, valid_from,
  lead(valid_from) OVER (PARTITION BY user_id, tid ORDER BY version) AS valid_to, files
FROM g
"""


def overlapping_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.overlapping_statements(
        lines(spark, tables_dir, "arrived_at", "transaction_date", "merchant", "amount"))


OVERLAPPING_STATEMENTS_SQL = _LINES_SQL + f"""
, c AS (SELECT user_id, filename, arrived_at, {_strip('transaction_date')} AS d, {_strip('merchant')} AS m,
    {_strip('amount')} AS a, count(*) AS n
  FROM lines GROUP BY ALL HAVING coalesce(d, '') <> '' AND coalesce(m, '') <> '' AND coalesce(a, '') <> ''),
s AS (SELECT user_id, filename, sum(n) AS size FROM c GROUP BY ALL),
p AS (SELECT x.user_id, x.filename AS first_file, y.filename AS second_file, CAST(sum(least(x.n, y.n)) AS BIGINT) AS shared
  FROM c x JOIN c y ON x.user_id = y.user_id AND x.d = y.d AND x.m = y.m AND x.a = y.a
    AND (x.arrived_at, x.filename) < (y.arrived_at, y.filename) GROUP BY ALL)
SELECT p.*, shared / least(x.size, y.size) AS overlap
FROM p JOIN s x ON x.user_id = p.user_id AND x.filename = first_file
  JOIN s y ON y.user_id = p.user_id AND y.filename = second_file
WHERE shared / least(x.size, y.size) >= 0.25
"""
