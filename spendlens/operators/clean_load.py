"""Strict loading of cleaned statement files (the 17-column clean format).

A file loads only when every value of every row parses; one bad value keeps
the whole file out.  The check is a per-row flag combined per file with a
grouped aggregate, so a large file is checked by many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.parse import DECIMAL_NUMBER, MONEY, ntz_literal, parse_ntz
from spendlens.functions.text import strip_ws
from spendlens.operators.ingest import LEDGER_COLUMNS
from spendlens.operators.statements import DEFAULT_AS_OF, upload_id

# The 17 columns of a cleaned file, in order.
CLEAN_COLUMNS = (
    "transaction_id", "transaction_date", "timestamp", "amount", "currency", "payment_method", "is_credit",
    "merchant", "clean_description", "category", "hour_of_day", "day_of_week", "is_weekend", "is_night",
    "is_amount_anomaly", "is_frequency_anomaly", "is_merchant_anomaly",
)
# Boolean columns of a cleaned file, written True/False.
CLEAN_BOOLEANS = ("is_credit", "is_weekend", "is_night", "is_amount_anomaly", "is_frequency_anomaly",
                  "is_merchant_anomaly")


def _bool_text_ok(c: str):
    return F.coalesce(F.lower(strip_ws(F.col(c))).isin("true", "false"), F.lit(False))


def _int_text_ok(c: str):
    return F.col(c).isNotNull() & strip_ws(F.col(c)).try_cast("int").isNotNull()


def row_parses(date_col: str = "transaction_date", ts_col: str = "timestamp"):
    """True when every typed value of a cleaned row parses."""
    checks = [
        parse_ntz(F.col(date_col), "yyyy-MM-dd").isNotNull(),
        parse_ntz(F.col(ts_col), "yyyy-MM-dd HH:mm:ss").isNotNull(),
        F.coalesce(strip_ws(F.col("amount")).rlike(DECIMAL_NUMBER), F.lit(False)),
        *[_bool_text_ok(c) for c in CLEAN_BOOLEANS],
        _int_text_ok("hour_of_day"),
        _int_text_ok("day_of_week"),
    ]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return F.coalesce(ok, F.lit(False))


def strict_load(rows: DataFrame, user_id: str) -> tuple[DataFrame, DataFrame]:
    """``(loaded, files)``: typed rows of files whose every row parses, for
    ``user_id``; and per file its number of rows and of bad rows."""
    judged = rows.withColumn("_ok", row_parses())
    files = judged.groupBy("filename").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("_ok")).alias("bad_rows"))
    j = judged.join(files, "filename")
    flag = {c: (F.lower(strip_ws(F.col(c))) == "true").alias(c) for c in CLEAN_BOOLEANS}
    loaded = j.where("bad_rows = 0").select(
        F.lit(user_id).alias("user_id"), "filename", "line_no", "transaction_id",
        parse_ntz(F.col("transaction_date"), "yyyy-MM-dd").alias("transaction_date"),
        parse_ntz(F.col("timestamp"), "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        F.round(strip_ws(F.col("amount")).try_cast("decimal(38,16)"), 2).cast(MONEY).alias("amount"),
        F.coalesce(F.col("currency"), F.lit("EUR")).alias("currency"), "payment_method", flag["is_credit"],
        "merchant", F.coalesce(F.col("clean_description"), F.col("merchant")).alias("clean_description"),
        "category",
        strip_ws(F.col("hour_of_day")).cast("int").alias("hour_of_day"),
        strip_ws(F.col("day_of_week")).cast("int").alias("day_of_week"),
        flag["is_weekend"], flag["is_night"], flag["is_amount_anomaly"], flag["is_frequency_anomaly"],
        flag["is_merchant_anomaly"], F.lit(None).cast("double").alias("anomaly_score"),
    )
    return loaded, files


def new_ledger_rows(loaded: DataFrame, ledger: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``loaded`` in the ledger's columns, without rows that the ledger holds already.

    Cleaned files number their transactions from the start each time, so file and
    line are added to the id.  Storage ids follow the ledger's, in file order.
    """
    upload = upload_id(F.col("user_id"), F.col("filename"))
    rows = loaded.withColumn("upload_id", upload).withColumn(
        "transaction_id", F.concat_ws("_", "transaction_id", "upload_id", "line_no"))
    rows = rows.join(ledger.select("transaction_id"), "transaction_id", "left_anti").orderBy("filename", "line_no")
    last = ledger.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    added = {
        "id": F.lit(last + 1) + F.monotonically_increasing_id(),
        "predicted_category": F.lit(None).cast("string"),
        "prediction_confidence": F.lit(None).cast("double"),
        "processed_at": F.lit(None).cast("timestamp_ntz"),
        "created_at": ntz_literal(as_of),
    }
    return rows.withColumns(added).select(*LEDGER_COLUMNS)


def upload_records(files: DataFrame, user_id: str, uploads: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One upload-log row per file: completed, or failed with its number of bad rows."""
    last = uploads.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    ok = F.col("bad_rows") == 0
    return files.select(
        (F.lit(last + 1) + F.monotonically_increasing_id()).alias("id"),
        upload_id(F.lit(user_id), F.col("filename")).alias("upload_id"), F.lit(user_id).alias("user_id"), "filename",
        ntz_literal(as_of).alias("upload_date"), F.col("n_rows").cast("int").alias("num_transactions"),
        F.when(ok, "completed").otherwise("failed").alias("status"),
        F.when(~ok, F.concat("bad_rows", F.lit(" rows have values that cannot be read"))).alias("error_message"),
        ok.alias("categorization_completed"), F.lit(False).alias("anomaly_detection_completed"),
    )
