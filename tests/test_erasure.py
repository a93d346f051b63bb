"""The streamed ledger that forgets users (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from spendlens.plans import erasure_jobs
from spendlens.streaming.erasure import current_lines, lines_in_use, stream_erase_users, unused_folders
from tests.oracle import assert_same_rows

LINES = ("user_id string, filename string, line_no long, arrived_at timestamp_ntz, transaction_id string, "
         "merchant string, amount string")
REQUESTS = "user_id string, requested_at timestamp_ntz"


def _day(day: int) -> dt.datetime:
    return dt.datetime(2025, 3, day)


EARLY = [
    ("ann", "a.csv", 1, _day(1), "T1", "cafe", "5.005"),
    ("ann", "a.csv", 2, _day(1), " ", "cafe", "2"),
    ("ann", "a.csv", 2, _day(1), " ", "cafe", "2"),
    ("bob", "b.csv", 1, _day(1), "T1", "cafe", "-7"),
    ("bob", "b.csv", 2, _day(1), "T2", " ", "7"),
    ("bob", "b.csv", 3, _day(1), "T3", "cafe", "9" * 20),
]
LATE = [
    ("ann", "c.csv", 1, _day(5), "T1 ", "cafe", "6"),
    ("ann", "late.csv", 1, _day(2), "T9", "cafe", "1"),
    ("ann", "same.csv", 1, _day(3), "T8", "cafe", "1"),
    ("bob", "d.csv", 1, _day(5), "T1", "cafe", "8"),
    ("bob", "d.csv", 2, _day(5), "T1", "cafe", "9"),
    (" ann", "e.csv", 1, _day(1), "T1", "cafe", "4"),
]
ERASE_ANN = [("ann", _day(3)), ("ann", _day(2)), ("nobody", _day(9))]
LEFT = {(" ann", "e.csv", 1, "T1", "4.00"), ("ann", "c.csv", 1, "T1", "6.00"), ("bob", "d.csv", 1, "T1", "8.00")}


@pytest.mark.parametrize("order", ["early late erase", "erase early late", "early erase late", "all"])
def test_order_of_arrival_does_not_matter_and_nothing_erased_stays(spark, tmp_path, order):
    parts = {"early": ("lines", EARLY, LINES), "late": ("lines", LATE, LINES), "erase": ("requests", ERASE_ANN, REQUESTS)}
    for folder, schema in (("lines", LINES), ("requests", REQUESTS)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{folder}/empty")

    def run():
        lines = spark.readStream.schema(LINES).parquet(f"{tmp_path}/lines/*")
        requests = spark.readStream.schema(REQUESTS).parquet(f"{tmp_path}/requests/*")
        return stream_erase_users(lines, requests, f"{tmp_path}/out", f"{tmp_path}/checkpoint", buckets=2)

    steps = [["early", "late", "erase"]] if order == "all" else [[name] for name in order.split()]
    for names in steps:
        for name in names:
            folder, rows, schema = parts[name]
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{folder}/{name}")
        ledger = run()
    again = run()
    for got in (ledger, again, current_lines(spark, f"{tmp_path}/out")):
        rows = [(r.user_id, r.filename, r.line_no, r.transaction_id, str(r.amount)) for r in got.collect()]
        assert Counter(rows) == Counter(LEFT)
    stored = lines_in_use(spark, f"{tmp_path}/out").where("user_id = 'ann'").collect()
    assert {r.filename for r in stored} == {"c.csv"}
    unused = unused_folders(spark, f"{tmp_path}/out")
    if order == "early late erase":
        assert unused and "ann" in {r.user_id for r in spark.read.parquet(*unused).collect()}


def test_matches_sql(spark, sf001, duck001):
    assert_same_rows(erasure_jobs.stream_erase_users(spark, sf001), duck001, erasure_jobs.STREAM_ERASE_USERS_SQL)
