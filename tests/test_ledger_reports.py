"""Ledger reports, anomaly rules and rankings against plain SQL over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendlens.plans import ledger_reports as L
from tests.oracle import assert_same_rows

CASES = [
    ("spend_by_category", L.SPEND_BY_CATEGORY_SQL),
    ("spending_summary", L.SPENDING_SUMMARY_SQL),
    ("category_breakdown", L.CATEGORY_BREAKDOWN_SQL),
    ("ledger_counts", L.LEDGER_COUNTS_SQL),
    ("anomaly_summary", L.ANOMALY_SUMMARY_SQL),
    ("detect_anomalies", L.DETECT_ANOMALIES_SQL),
    ("flag_amount_zscore", L.FLAG_AMOUNT_ZSCORE_SQL),
    ("flag_merchant_bursts", L.FLAG_MERCHANT_BURSTS_SQL),
    ("flag_night_categories", L.FLAG_NIGHT_CATEGORIES_SQL),
    ("flag_duplicate_charges", L.FLAG_DUPLICATE_CHARGES_SQL),
    ("flag_first_seen_merchants", L.FLAG_FIRST_SEEN_MERCHANTS_SQL),
    ("sigma_outliers", L.SIGMA_OUTLIERS_SQL),
    ("category_share", L.CATEGORY_SHARE_SQL),
    ("daily_totals", L.DAILY_TOTALS_SQL),
    ("time_of_day_totals", L.TIME_OF_DAY_TOTALS_SQL),
    ("ledger_extent", L.LEDGER_EXTENT_SQL),
    ("transaction_points", L.TRANSACTION_POINTS_SQL),
    ("time_features", L.TIME_FEATURES_SQL),
    ("filter_transactions", L.FILTER_TRANSACTIONS_SQL),
    ("recent_transactions", L.RECENT_TRANSACTIONS_SQL),
    ("rank_by_amount", L.RANK_BY_AMOUNT_SQL),
    ("page_transactions", L.PAGE_TRANSACTIONS_SQL),
    ("top_merchants", L.TOP_MERCHANTS_SQL),
    ("insight_top_categories", L.INSIGHT_TOP_CATEGORIES_SQL),
    ("insight_top_merchants", L.INSIGHT_TOP_MERCHANTS_SQL),
    ("insight_unusual_amounts", L.INSIGHT_UNUSUAL_AMOUNTS_SQL),
    ("insight_repeated_charges", L.INSIGHT_REPEATED_CHARGES_SQL),
    ("insight_weekend", L.INSIGHT_WEEKEND_SQL),
    ("insight_late_night", L.INSIGHT_LATE_NIGHT_SQL),
    ("rescore_ledger_anomalies", L.RESCORE_LEDGER_ANOMALIES_SQL),
    ("monthly_spend_trend", L.MONTHLY_SPEND_TREND_SQL),
    ("recurring_spending", L.RECURRING_SPENDING_SQL),
    ("peer_spending", L.PEER_SPENDING_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck001, name, sql):
    df = getattr(L, name)(spark, sf001)
    assert_same_rows(df, duck001, sql)


def test_approx_distinct_merchants_within_bounds(spark, sf001, duck001):
    got = {r.user_id: r.distinct_merchants for r in L.approx_distinct_merchants(spark, sf001).collect()}
    exact = dict(duck001.execute(
        "SELECT user_id, count(DISTINCT merchant) FROM ledger_rows GROUP BY user_id").fetchall())
    assert got.keys() == exact.keys()
    for user, n in exact.items():
        if n <= 100:
            assert got[user] == n, (user, got[user], n)
        else:
            assert abs(got[user] - n) <= 0.05 * n


def test_approx_percentiles_rank_error(spark, sf001, duck001):
    got = L.approx_amount_percentiles(spark, sf001).collect()
    assert got
    for r in got:
        amounts = [a for (a,) in duck001.execute(
            "SELECT amount FROM ledger_rows WHERE NOT coalesce(is_credit, false) AND category = ? ORDER BY amount",
            [r.category]).fetchall()]
        assert r.n == len(amounts)
        for f, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math
            target = math.ceil(f * r.n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert ranks, (r.category, v)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * r.n)


def test_analytics_report_matches_flat_reports(spark, sf001):
    rep = L.analytics_report(spark, sf001)
    flat = rep.select("user_id", F.explode("by_category").alias("c")).select(
        "user_id", "c.category", "c.total", "c.count")
    base = L.spend_by_category(spark, sf001).select("user_id", "category", "total", "count")
    assert flat.exceptAll(base).count() == 0 and base.exceptAll(flat).count() == 0
    top = L.top_merchants(spark, sf001)
    flat_m = rep.select("user_id", F.posexplode("by_merchant").alias("pos", "m")).select(
        "user_id", (F.col("pos") + 1).alias("rank"), "m.merchant", "m.category", "m.total", "m.count")
    assert flat_m.exceptAll(top).count() == 0 and top.exceptAll(flat_m).count() == 0


def test_dashboard_one_row_per_user(spark, sf001):
    d = L.dashboard_report(spark, sf001)
    users = L.ledger(spark, sf001).select("user_id").distinct().count()
    assert d.count() == users == d.select("user_id").distinct().count()
    assert d.where(F.size("insights") > 13).count() == 0
    assert d.where(F.size("recent_transactions") > 10).count() == 0


def test_generate_insights_concatenates_sections(spark, sf001):
    g = L.generate_insights(spark, sf001)
    parts = [L.insight_top_categories, L.insight_top_merchants, L.insight_unusual_amounts,
             L.insight_repeated_charges, L.insight_weekend, L.insight_late_night]
    want = sum(p(spark, sf001).count() for p in parts)
    assert g.count() == want
    assert g.groupBy("user_id").count().where("count > 13").count() == 0
    first = g.where("position = 1").select("user_id", "type").collect()
    assert all(r.type == "spending_summary" for r in first if r.type != "top_merchant")


def test_title_case_rule(spark):
    from spendlens.functions.text import title_case
    df = spark.createDataFrame([("ROSA'S CAFE",), ("h&m",), ("m7toll shop",), (None,), ("",)], "m string")
    got = [r[0] for r in df.select(title_case(F.col("m"))).collect()]
    assert got == ["Rosa'S Cafe", "H&M", "M7Toll Shop", None, ""]


def test_dashboard_parts_equal_the_flat_reports(spark, sf001):
    d = L.dashboard_report(spark, sf001)
    summary = d.select("user_id", "summary.total_income", "summary.total_spending", "summary.net",
                       "summary.num_transactions", "summary.avg_transaction")
    flat = L.spending_summary(spark, sf001)
    assert summary.exceptAll(flat).count() == 0 and flat.exceptAll(summary).count() == 0
    recent = d.select("user_id", F.explode("recent_transactions").alias("r")).select("user_id", "r.*")
    base = L.recent_transactions(spark, sf001)
    assert recent.exceptAll(base).count() == 0 and base.exceptAll(recent).count() == 0
    counts = {r.user_id: r.anomalous for r in L.ledger_counts(spark, sf001).where("user_id IS NOT NULL").collect()}
    assert {r.user_id: r.anomaly_count for r in d.collect()} == counts
    ins = d.select("user_id", F.explode("insights").alias("i")).select("user_id", "i.*")
    gen = L.generate_insights(spark, sf001)
    assert ins.exceptAll(gen).count() == 0 and gen.exceptAll(ins).count() == 0


def test_rescoring_detects_anomalies_once(spark, sf0001):
    changed = L.rescore_ledger_anomalies(spark, sf0001)
    assert "Window" not in changed._jdf.queryExecution().toString()
