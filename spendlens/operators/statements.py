"""Operators over raw statement lines (every value still text).

A line is identified by ``(user_id, filename, line_no)``; a file by
``(user_id, filename)``.  A file delivered twice yields identical copies of
its lines, removed first.  Per-file rules group by file plus a finer key
(transaction id or line), so one very large file still spreads over tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.parse import (
    DATE_FORMATS, TIMESTAMP_FORMATS, is_decimal_text, ntz_literal, parse_amount, parse_first, parse_flag,
)
from spendlens.functions.text import is_blank, normalize_description, normalize_merchant, strip_ws

LINE_KEY = ("user_id", "filename", "line_no")
FILE_KEY = ("user_id", "filename")
# The thirteen columns of a raw statement, in file order.
STATEMENT_COLUMNS = (
    "transaction_id", "transaction_date", "timestamp", "description", "merchant", "amount",
    "currency", "payment_method", "is_credit", "category", "is_amount_anomaly",
    "is_frequency_anomaly", "is_merchant_anomaly",
)
# Columns an upload must carry; description stands in for clean_description.
REQUIRED_COLUMNS = ("transaction_id", "transaction_date", "amount", "merchant", "description")

REASON_NO_AMOUNT = "Missing or invalid amount"
REASON_NO_MERCHANT = "Missing merchant name"
REASON_AMOUNT_TOO_LARGE = "Amount out of range"

DEFAULT_AS_OF = dt.datetime(2025, 7, 31)


def statement_lines(raw: DataFrame) -> DataFrame:
    """One row per line: copies from a file delivered twice are dropped.

    Rows are hash-partitioned on the line key first.  Copies are rare, so a
    map-side combine would shrink nothing; this way the one shuffle dedup needs
    is the only one, and the dedup runs on its partitions in parallel.
    Copies are identical rows, so ``distinct`` removes them; it groups on the
    columns themselves, which the hash aggregate handles without sorting.
    """
    return raw.repartition(*LINE_KEY).distinct()


def upload_id(user: Column, filename: Column) -> Column:
    """Deterministic upload id of a file: retries and reruns agree."""
    return F.concat(F.lit("up_"), F.substring(F.sha2(F.concat_ws("/", user, filename), 256), 1, 32))


def tag_uploads(lines: DataFrame) -> DataFrame:
    """Add ``upload_id`` (one per file) and ``row_seq`` (the file position)."""
    return lines.withColumn("upload_id", upload_id(F.col("user_id"), F.col("filename"))).withColumn(
        "row_seq", F.col("line_no"))


def read_statements(lines: DataFrame) -> DataFrame:
    """Lines tagged with user, upload, file and position; values untouched as text."""
    t = tag_uploads(lines)
    return t.select("user_id", "upload_id", "filename", "row_seq", *STATEMENT_COLUMNS)


class MissingColumnsError(ValueError):
    """An upload lacks required columns; ``missing`` names all of them."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("Missing required columns: " + ", ".join(missing))


def resolve_columns(df: DataFrame) -> DataFrame:
    """Map an upload's columns onto the thirteen statement columns.

    transaction_id, transaction_date, amount, merchant and a description are
    required; ``clean_description`` is preferred and ``description`` used when it
    is absent.  Every missing name is reported at once.  Optional columns that
    are absent become null.
    """
    cols = set(df.columns)
    missing = [c for c in ("transaction_id", "transaction_date", "amount", "merchant") if c not in cols]
    if "clean_description" not in cols and "description" not in cols:
        missing.append("clean_description or description")
    if missing:
        raise MissingColumnsError(missing)
    text = "clean_description" if "clean_description" in cols else "description"
    keep = [c for c in df.columns if c not in STATEMENT_COLUMNS and c != "clean_description"]
    out = [F.col(text).alias("description") if c == "description"
           else (F.col(c) if c in cols else F.lit(None).cast("string").alias(c)) for c in STATEMENT_COLUMNS]
    return df.select(*keep, *out)


def check_statement_columns(lines: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Per file, every required column that is null on all its lines, in order, and ``ok``."""
    agg = lines.groupBy(*FILE_KEY).agg(*[F.count(c).alias(f"_n_{c}") for c in required])
    names = F.array(*[F.when(F.col(f"_n_{c}") == 0, F.lit(c)) for c in required])
    missing = F.filter(names, lambda x: x.isNotNull())
    return agg.select(*FILE_KEY, missing.alias("missing")).withColumn("ok", F.size("missing") == 0)


def stripped_id() -> Column:
    return strip_ws(F.col("transaction_id"))


def has_id() -> Column:
    """The stripped id is present and not empty."""
    return F.coalesce(stripped_id() != "", F.lit(False))


def generated_id(user: Column, filename: Column, line_no: Column, digits: int = 12) -> Column:
    """'txn_' and up to 64 hex digits derived from the line's identity, so reruns agree."""
    key = F.concat_ws("\u001f", user, filename, line_no.cast("string"))
    return F.concat(F.lit("txn_"), F.substring(F.sha2(key, 256), 1, digits))


def fill_transaction_ids(lines: DataFrame) -> DataFrame:
    """Stripped ids; a null or blank id becomes a generated one (``id_generated``)."""
    gen = ~has_id()
    tid = F.when(gen, generated_id(F.col("user_id"), F.col("filename"), F.col("line_no"))).otherwise(stripped_id())
    return lines.select(*LINE_KEY, tid.alias("transaction_id"), gen.alias("id_generated"))


def duplicate_ids(lines: DataFrame) -> DataFrame:
    """Lines whose stripped id occurs on two or more lines of the same file, first included."""
    keyed = lines.where(has_id()).select(*LINE_KEY, stripped_id().alias("transaction_id"))
    w = Window.partitionBy(*FILE_KEY, "transaction_id")
    counted = keyed.withColumn("occurrences", F.count(F.lit(1)).over(w))
    return counted.where(F.col("occurrences") > 1)


def first_per_id(lines: DataFrame) -> DataFrame:
    """Keep the first line (smallest line_no) of each stripped id within its file; lines
    with a null or empty id are all kept.  Adds ``tid``, the stripped id."""
    keyed = lines.withColumn("tid", stripped_id()).withColumn("_has", F.coalesce(F.col("tid") != "", F.lit(False)))
    w = Window.partitionBy(*FILE_KEY, F.when(F.col("_has"), F.col("tid")),
                           F.when(~F.col("_has"), F.col("line_no"))).orderBy("line_no")
    ranked = keyed.withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).drop("_rn", "_has")


def dedupe_first(lines: DataFrame) -> DataFrame:
    """The kept lines with their stripped id and the other columns unchanged."""
    kept = first_per_id(lines)
    rest = [c for c in STATEMENT_COLUMNS if c != "transaction_id"]
    return kept.select(*LINE_KEY, F.col("tid").alias("transaction_id"), *rest)


def coerce_dates(lines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                 date_formats: tuple[str, ...] = DATE_FORMATS,
                 timestamp_formats: tuple[str, ...] = TIMESTAMP_FORMATS) -> DataFrame:
    """Parsed ``transaction_date`` (``as_of`` when unreadable) and ``timestamp`` (the
    date when unreadable), with ``date_valid`` and ``has_time``."""
    d = parse_first(F.col("transaction_date"), date_formats)
    t = parse_first(F.col("timestamp"), timestamp_formats)
    as_of_lit = ntz_literal(as_of)
    date = F.coalesce(d, as_of_lit)
    return lines.select(
        *LINE_KEY,
        date.alias("transaction_date"),
        F.coalesce(t, date).alias("timestamp"),
        d.isNotNull().alias("date_valid"),
        t.isNotNull().alias("has_time"),
    )


def reject_reason() -> Column:
    """The first failed check of a line, null when it passes."""
    amount = F.col("amount")
    return (
        F.when(is_blank(amount), F.lit(REASON_NO_AMOUNT))
        .when(is_blank(F.col("merchant")), F.lit(REASON_NO_MERCHANT))
        .when(~is_decimal_text(amount),
              F.concat(F.lit("could not convert string to float: '"), amount, F.lit("'")))
        .when(parse_amount(amount).isNull(), F.lit(REASON_AMOUNT_TOO_LARGE))
    )


def validate_rows(lines: DataFrame) -> DataFrame:
    """Per line: ``reject_reason`` (first failed check) and the parsed ``amount_value``."""
    reason = reject_reason()
    return lines.select(
        *LINE_KEY,
        reason.alias("reject_reason"),
        F.when(reason.isNull(), parse_amount(F.col("amount"))).alias("amount_value"),
    )


def is_valid_line() -> Column:
    return reject_reason().isNull()


def _blank_to_null(c: Column) -> Column:
    s = strip_ws(c)
    return F.when(s != "", s)


def conform_ledger(lines: DataFrame) -> DataFrame:
    """Valid lines cast to ledger types: stripped text, parsed amount, loose booleans,
    'EUR' as the default currency."""
    kept = lines.where(is_valid_line())
    return kept.select(
        *LINE_KEY,
        strip_ws(F.col("merchant")).alias("merchant"),
        F.coalesce(strip_ws(F.col("description")), F.lit("")).alias("description"),
        parse_amount(F.col("amount")).alias("amount"),
        F.coalesce(_blank_to_null(F.col("currency")), F.lit("EUR")).alias("currency"),
        _blank_to_null(F.col("payment_method")).alias("payment_method"),
        parse_flag(F.col("is_credit")).alias("is_credit"),
        _blank_to_null(F.col("category")).alias("category"),
        parse_flag(F.col("is_amount_anomaly")).alias("is_amount_anomaly"),
        parse_flag(F.col("is_frequency_anomaly")).alias("is_frequency_anomaly"),
        parse_flag(F.col("is_merchant_anomaly")).alias("is_merchant_anomaly"),
    )


def resolve_category(lines: DataFrame) -> DataFrame:
    """Final category without a model: the stripped given one, else 'Other'."""
    given = _blank_to_null(F.col("category"))
    return lines.select(
        *LINE_KEY,
        F.coalesce(given, F.lit("Other")).alias("category"),
        F.when(given.isNull(), F.lit("default")).otherwise(F.lit("given")).alias("category_source"),
        F.when(given.isNull(), F.lit(0.0)).alias("prediction_confidence"),
    )


def normalize_descriptions(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_KEY, normalize_description(F.col("description")).alias("clean_description"))


def normalize_merchants(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_KEY, normalize_merchant(F.col("merchant")).alias("merchant_norm"))


def time_columns(ts: Column) -> list[Column]:
    """hour_of_day, day_of_week (Monday 0), is_weekend and is_night of a timestamp."""
    return [
        F.hour(ts).alias("hour_of_day"),
        F.weekday(ts).alias("day_of_week"),
        F.weekday(ts).isin(5, 6).alias("is_weekend"),
        F.hour(ts).between(0, 5).alias("is_night"),
    ]


def clean_statements(lines: DataFrame) -> DataFrame:
    """The offline cleaner: normalised description and merchant, parsed timestamp and
    time features; the other columns pass as text."""
    ts = parse_first(F.col("timestamp"), TIMESTAMP_FORMATS)
    return lines.select(
        *LINE_KEY,
        "transaction_id", "transaction_date",
        ts.alias("timestamp"),
        "amount", "currency", "payment_method", "is_credit",
        normalize_merchant(F.col("merchant")).alias("merchant"),
        normalize_description(F.col("description")).alias("clean_description"),
        "category",
        *time_columns(ts),
        "is_amount_anomaly", "is_frequency_anomaly", "is_merchant_anomaly",
    )
