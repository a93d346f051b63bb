"""Statement-line jobs against plain SQL, or a brute-force Python rule where SQL
cannot state the behaviour (Unicode word boundaries)."""

from __future__ import annotations

import re

import pytest

from spendlens.plans import statement_jobs as S


NOISE = set("approved auth authcode batch card chip contactless credit debit ecom ecommerce exchange fee fx "
            "intl mastercard online payment pending pin pos purchase recurring ref seq settled subscription "
            "tap term terminal trace transaction visa".split())


def clean_text(text):
    """Brute-force statement of the description rule with Python's Unicode regexes."""
    if text is None:
        return ""
    s = text.lower()
    s = re.sub(r"[-_*@.|#:/;]", " ", s)
    s = re.sub(r"\b[a-z\d]*\d[a-z\d]*\b", " ", s)
    return " ".join(t for t in s.split() if len(t) > 1 and t not in NOISE)


def test_normalize_descriptions_matches_python_rule(spark, sf001):
    got = {(r.user_id, r.filename, r.line_no): r.clean_description
           for r in S.normalize_descriptions(spark, sf001).collect()}
    raw = S.lines(spark, sf001).select("user_id", "filename", "line_no", "description").collect()
    assert len(got) == len(raw)
    bad = [(r.description, got[(r.user_id, r.filename, r.line_no)]) for r in raw
           if got[(r.user_id, r.filename, r.line_no)] != clean_text(r.description)]
    assert not bad, bad[:5]


def test_clean_statement_files_round_trips(spark, sf001):
    out = S.clean_statement_files(spark, sf001)
    rows = {(r.user_id, r.filename, r.line_no): r for r in out.collect()}
    raw = S.lines(spark, sf001).collect()
    assert len(rows) == len(raw)
    for r in raw[:3000]:
        c = rows[(r.user_id, r.filename, r.line_no)]
        assert c.clean_description == clean_text(r.description)
        assert c.amount == r.amount and c.category == r.category and c.transaction_id == r.transaction_id
        if c.timestamp is not None:
            assert c.is_night == (c.timestamp.hour < 6)
            assert c.day_of_week == c.timestamp.weekday()
