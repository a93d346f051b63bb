"""Nested per-user reports: analytics and the dashboard.

Each part is aggregated per user on its own, then the parts are joined on
``user_id`` (one row per user on every side).  Arrays are built from
already-aggregated rows and sorted with ``sort_array`` on a leading sort key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.parse import MONEY_SUM
from spendlens.operators import insights, ranking, reports


def _by_category_arrays(tx: DataFrame) -> DataFrame:
    debit_amt = F.when(reports.is_debit(), F.col("amount"))
    per = tx.groupBy("user_id", "category").agg(
        F.sum(debit_amt).alias("total"), F.count(debit_amt).alias("count"),
        F.sum(F.when(reports.is_credit(), F.col("amount"))).alias("income"),
    )
    user = per.groupBy("user_id").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY_SUM).alias("total_spent"),
        F.coalesce(F.sum("income"), F.lit(0)).cast(MONEY_SUM).alias("total_income"),
    )
    j = per.join(user, "user_id")
    pct = F.when(F.col("total_spent") > 0,
                 F.lit(100.0) * F.col("total").cast("double") / F.col("total_spent").cast("double")
                 ).otherwise(F.lit(0.0))
    item = F.struct(
        (-F.col("total")).alias("_neg"),
        F.col("category").alias("category"),
        F.col("total").cast(MONEY_SUM).alias("total"),
        F.col("count").alias("count"),
        (F.col("total").cast("double") / F.col("count")).alias("avg"),
        pct.alias("pct_of_total"),
    )
    arr = j.groupBy("user_id", "total_spent", "total_income").agg(
        F.sort_array(F.collect_list(F.when(F.col("count") > 0, item))).alias("_cats")
    )
    return arr.select(
        "user_id",
        F.transform("_cats", lambda s: F.struct(
            s["category"].alias("category"), s["total"].alias("total"), s["count"].alias("count"),
            s["avg"].alias("avg"), s["pct_of_total"].alias("pct_of_total"))).alias("by_category"),
        "total_spent",
        "total_income",
    )


def analytics_report(tx: DataFrame) -> DataFrame:
    """Per user: debit spending by category (largest first), the ten largest
    (merchant, category) debit totals, total spent and total income."""
    cats = _by_category_arrays(tx)
    top = ranking.top_merchants(tx, k=10)
    merch = top.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "merchant", "total", "count", "category"))).alias("_m")
    )
    out = cats.join(merch, "user_id", "left")
    by_merchant = F.coalesce(
        F.transform("_m", lambda s: F.struct(
            s["merchant"].alias("merchant"), s["total"].alias("total"), s["count"].alias("count"),
            s["category"].alias("category"))),
        F.array().cast("array<struct<merchant:string,total:decimal(28,2),count:bigint,category:string>>"),
    )
    return out.select("user_id", "by_category", by_merchant.alias("by_merchant"), "total_spent", "total_income")


def dashboard_report(tx: DataFrame, recent: int = 10) -> DataFrame:
    """Per user: summary with category breakdown, ordered insights, the ``recent``
    newest transactions and the anomaly count (rows with score > 0)."""
    summary = reports.spending_summary(tx).join(reports.category_breakdown(tx), "user_id")
    summary = summary.select(
        "user_id",
        F.struct("total_income", "total_spending", "net", "num_transactions", "avg_transaction",
                 "category_breakdown").alias("summary"),
    )
    ins = insights.generate_insights(tx)
    ins = ins.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct(*[c for c in ins.columns if c != "user_id"]))).alias("insights")
    )
    rec = ranking.recent_transactions(tx, k=recent)
    rec = rec.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct(*[c for c in rec.columns if c != "user_id"]))).alias("recent_transactions")
    )
    counts = tx.groupBy("user_id").agg(
        F.count_if(F.coalesce(F.col("anomaly_score") > 0, F.lit(False))).alias("anomaly_count")
    )
    out = summary.join(ins, "user_id", "left").join(rec, "user_id").join(counts, "user_id")
    return out.select(
        "user_id", "summary",
        F.coalesce("insights", F.array().cast(ins.schema["insights"].dataType)).alias("insights"),
        "recent_transactions", "anomaly_count",
    )
