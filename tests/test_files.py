"""Statement and cleaned CSV files: layouts, missing columns, quoting, strict loading.
All file contents are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from spendlens.operators.statements import REQUIRED_COLUMNS, MissingColumnsError, resolve_columns, validate_rows
from spendlens.plans import categorizer_jobs as C
from spendlens.sources.workspace import checkpoint_root, materialize, new_run_dir


def _write(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        w.writerow(header)
        w.writerows(rows)


def test_resolve_columns_reports_every_missing_name(spark):
    df = spark.createDataFrame([("1", "2025-01-01")], "transaction_id string, transaction_date string")
    with pytest.raises(MissingColumnsError) as err:
        resolve_columns(df)
    assert err.value.missing == ["amount", "merchant", "clean_description or description"]


def test_resolve_columns_prefers_clean_description(spark):
    df = spark.createDataFrame([("1", "d", "5", "M", "raw", "clean")],
                               "transaction_id string, transaction_date string, amount string, merchant string, "
                               "description string, clean_description string")
    r = resolve_columns(df).first()
    assert r.description == "clean" and r.category is None


MIXED = {
    "user_id=u1/plain.csv": (
        ["transaction_id", "transaction_date", "amount", "merchant", "description"],
        [["T1", "2025-01-02", "5", "M1", "D1"], ["T2", "2025-01-03", "6", "M2", "D2"]]),
    "user_id=u1/other order.CSV": (
        ["\ufeffdescription", " merchant ", "is_credit", "amount", "transaction_date", "transaction_id"],
        [["D1", "M1", "True", "5", "2025-01-02", "T1"], ["D2", "M2", None, "6", "2025-01-03"]]),
    "user_id=u2/both texts.csv": (
        ["transaction_id", "description", "clean_description", "transaction_date", "amount", "merchant", "unknown"],
        [["T1", "raw", "D1", "2025-01-02", "5", "M1", "x"]]),
    "user_id=u2/lacks two.csv": (["transaction_id", "transaction_date", "description"], [["T1", "2025-01-02", "D1"]]),
    "user_id=u2/longer line.csv": (
        ["transaction_id", "transaction_date", "amount", "merchant", "description"],
        [["T1", "2025-01-02", "1", "234.50", "M1", "D1"]]),
    "user_id=u2/no lines.csv": (["transaction_id", "transaction_date", "amount", "merchant", "description"], []),
    "user_id=u2/empty.csv": ([], []),
}
WANTED = {
    ("plain.csv", 1, "T1", "2025-01-02", "5", "M1", "D1", None),
    ("plain.csv", 2, "T2", "2025-01-03", "6", "M2", "D2", None),
    ("other order.CSV", 1, "T1", "2025-01-02", "5", "M1", "D1", "True"),
    ("other order.CSV", 2, None, "2025-01-03", "6", "M2", "D2", None),
    ("both texts.csv", 1, "T1", "2025-01-02", "5", "M1", "D1", None),
}
SHOWN = ("transaction_id", "transaction_date", "amount", "merchant", "description", "is_credit")


def test_materialized_rows_are_kept_once_and_compressed(spark):
    root = checkpoint_root(spark).removeprefix("file:").lstrip("/")
    rows = materialize(spark.range(20_000).select("id", F.repeat(F.lit("statement line "), 20).alias("text")))
    assert rows.count() == 20_000 and rows.agg(F.sum("id")).first()[0] == 199_990_000
    files = [f.removeprefix("file:") for f in rows.inputFiles()]
    assert files and all(f.lstrip("/").startswith(root) for f in files)
    assert sum(os.path.getsize(f) for f in files) < 20_000 * 300 / 10


def test_load_clean_csv_is_all_or_nothing_per_file(spark, sf0001):
    from spendlens.operators.clean_load import CLEAN_COLUMNS

    folder = new_run_dir(spark, "clean_files_test")
    good = ["G1", "2025-01-05", "2025-01-05 10:00:00", "12.345", None, "CARD", "False", "shop", None, "Food",
            "10", "6", "True", "False", "False", "False", "False"]
    bad = list(good)
    bad[1] = "2025-02-30"
    _write(f"{folder}/good.csv", CLEAN_COLUMNS, [good, good[:0] + ["G2"] + good[1:]])
    _write(f"{folder}/bad.csv", CLEAN_COLUMNS, [good, bad])
    out = C.load_clean_csv(spark, folder, "demo_user", sf0001).collect()
    assert {r.filename for r in out} == {"good.csv"} and len(out) == 2
    r = [x for x in out if x.transaction_id == "G1"][0]
    assert str(r.amount) == "12.35" and r.currency == "EUR" and r.clean_description == "shop"
    assert r.is_weekend is True and r.anomaly_score is None and r.line_no == 1
