"""Plan shape: no Python on the row path, no window over a whole table, filters and
column pruning reach the scan, top-k is limited before the shuffle."""

from __future__ import annotations

import re

import pytest

from spendlens.plans import categorizer_jobs as C
from spendlens.plans import ledger_reports as L
from spendlens.plans import statement_jobs as S

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
JOBS = [
    L.spend_by_category, L.spending_summary, L.category_breakdown, L.category_share, L.daily_totals,
    L.detect_anomalies, L.anomaly_summary, L.sigma_outliers, L.generate_insights, L.analytics_report,
    L.dashboard_report, L.page_transactions, L.rank_by_amount, L.monthly_spend_trend, L.recurring_spending,
    L.peer_spending, S.transaction_history, S.overlapping_statements, S.dedupe_first,
    S.conform_ledger, S.normalize_descriptions, S.upload_audit, S.resolve_id_collisions, C.tfidf_features,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_global_window(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(L.filter_transactions(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(user_id,usr_c162bad680)" in scan and "EqualTo(category,Food)" in scan
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    assert "clean_description" not in columns and "payment_method" not in columns and "amount" in columns


def test_only_needed_statement_columns_are_read(spark, sf001):
    scan = [line for line in _plan(S.duplicate_ids(spark, sf001)).splitlines() if "FileScan parquet" in line][0]
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    assert {c.split("#")[0] for c in columns.split(",")} == {"user_id", "filename", "line_no", "transaction_id"}


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(L.recent_transactions(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    plan = _plan(L.spend_by_category(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan
