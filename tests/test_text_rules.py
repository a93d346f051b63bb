"""Text rules against brute-force Python statements of them, on random strings
(letters with and without case, digits, separators, white space of several kinds)."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlens.functions.text import normalize_description, normalize_merchant, strip_ws, title_case

ALPHABET = "abcXYZ éÉß&'-_*@.|#:/;,0123456789 \t \n"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24)), min_size=20, max_size=60)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_title(s):
    """Upper-case a letter at the start or after a non-letter, lower-case the others."""
    out, prev_letter = [], False
    for ch in s:
        if ch.isalpha():
            out.append(ch.lower() if prev_letter else ch.upper())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


def py_merchant(s):
    return None if s is None else re.sub(r"[^a-z\s]", "", s.lower()).strip()


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


@SETTINGS
@given(values=texts)
def test_title_case_matches_rule(spark, values):
    got = _eval(spark, values, title_case)
    want = [None if v is None else py_title(v) for v in values]
    pairs = [(v, g, w) for v, g, w in zip(values, got, want) if g != w and "ß" not in (v or "")]
    assert not pairs, pairs[:3]


@SETTINGS
@given(values=texts)
def test_merchant_rule(spark, values):
    assert _eval(spark, values, normalize_merchant) == [py_merchant(v) for v in values]


@SETTINGS
@given(values=texts)
def test_strip_matches_python(spark, values):
    assert _eval(spark, values, strip_ws) == [None if v is None else v.strip() for v in values]


@SETTINGS
@given(values=texts)
def test_description_cleaning_is_idempotent(spark, values):
    once = _eval(spark, values, normalize_description)
    twice = _eval(spark, once, normalize_description)
    assert once == twice
    assert all(o is not None and "  " not in o and o == o.strip() for o in once)
