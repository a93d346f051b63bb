"""Recurring payments, peers, versions and overlaps on small cases made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from spendlens.operators import comparisons as c

TX = "user_id string, merchant string, category string, transaction_date timestamp_ntz, amount decimal(18,2), is_credit boolean"


def _payments(user, merchant, months, amount="10.00", credit=None):
    return [(user, merchant, "Food", dt.datetime(y, m, 3), Decimal(amount), credit) for y, m in months]


def test_runs_of_months(spark):
    rows = (
        _payments("a", "over new year", [(2024, 11), (2024, 12), (2025, 1), (2025, 1)])
        + _payments("a", "twice", [(2024, 1), (2024, 2), (2024, 3), (2024, 5), (2024, 6), (2024, 7), (2024, 8)])
        + _payments("a", "two months", [(2024, 3), (2024, 4)])
        + _payments("a", "refunds", [(2024, 3), (2024, 4), (2024, 5)], credit=True)
        + _payments("b", "stopped", [(2024, 3), (2024, 4), (2024, 5)])
        + _payments("b", "salary", [(2024, 6)], credit=True)
    )
    got = {(r.merchant, str(r.first_month), str(r.last_month), r.months, r.payments, r.total, r.ongoing)
           for r in c.recurring_spending(spark.createDataFrame(rows, TX)).collect()}
    assert got == {
        ("over new year", "2024-11-01", "2025-01-01", 3, 4, Decimal("40.00"), True),
        ("twice", "2024-01-01", "2024-03-01", 3, 3, Decimal("30.00"), False),
        ("twice", "2024-05-01", "2024-08-01", 4, 4, Decimal("40.00"), False),
        ("stopped", "2024-03-01", "2024-05-01", 3, 3, Decimal("30.00"), False),
    }


def test_peers_with_ties_and_an_even_number(spark):
    rows = [row for user, amount in [("a", "1.00"), ("b", "5.00"), ("c", "5.00"), ("d", "20000.01")]
            for row in _payments(user, "m", [(2024, 1)], amount)]
    rows += _payments("a", "m", [(2024, 2)], "2.01", credit=False) + _payments("d", "pay", [(2024, 5)], credit=True)
    got = {r.user_id: (r.monthly, r.peers, r.peer_median, r.percentile)
           for r in c.peer_spending(spark.createDataFrame(rows, TX)).collect()}
    assert got == {
        "a": (Decimal("1.51"), 4, 5.0, 0.0),
        "b": (Decimal("5.00"), 4, 5.0, 25.0),
        "c": (Decimal("5.00"), 4, 5.0, 25.0),
        "d": (Decimal("10000.01"), 4, 5.0, 75.0),
    }


def test_smaller_values_are_counted_across_ranges(spark):
    rng = random.Random(7)
    counts = {("g", rng.randrange(10 ** rng.randrange(1, 8))): rng.randrange(1, 5) for _ in range(500)}
    rows = [(g, Decimal(v) / 100, n) for (g, v), n in counts.items()] + [("other", Decimal(1), 3)]
    df = spark.createDataFrame(rows, "g string, v decimal(28,2), n long")
    for r in c.count_below(df, "g", "v", "n").collect():
        assert r.below == sum(n for g, v, n in rows if g == r.g and v < r.v)


def test_going_back_to_an_earlier_amount_is_a_new_version(spark):
    rows = [("u", f"f{k}", line, dt.datetime(2025, 1, k), " T1", merchant, amount) for k, line, merchant, amount in [
        (1, 1, "M", "5"), (2, 1, " M ", "5.00"), (3, 1, "M", "6"), (3, 2, "M", "7"), (4, 1, "M", "5"), (5, 1, "", "9")]]
    lines = spark.createDataFrame(rows, (
        "user_id string, filename string, line_no long, arrived_at timestamp_ntz, transaction_id string, "
        "merchant string, amount string"))
    got = [(r.version, str(r.amount), r.valid_from.day, r.valid_to and r.valid_to.day, r.files)
           for r in c.transaction_history(lines).orderBy("version").collect()]
    assert got == [(1, "5.00", 1, 3, 2), (2, "6.00", 3, 4, 1), (3, "5.00", 4, None, 1)]


def test_lines_match_one_to_one(spark):
    content = {"a": "xxyz", "b": "xyqr", "c": "z", "d": "rrrrr"}
    rows = [("u", name, k, dt.datetime(2025, 1, 9 - ord(name) + 96), f" {letter}", "M", "1")
            for name, letters in content.items() for k, letter in enumerate(letters)]
    rows += [("u", name, 90, dt.datetime(2025, 1, 1), None, "M", "1") for name in "bd"]
    lines = spark.createDataFrame(rows, (
        "user_id string, filename string, line_no long, arrived_at timestamp_ntz, transaction_date string, "
        "merchant string, amount string"))
    got = {(r.first_file, r.second_file, r.shared, r.overlap) for r in c.overlapping_statements(lines).collect()}
    assert got == {("b", "a", 2, 0.5), ("c", "a", 1, 1.0), ("d", "b", 1, 0.25)}
