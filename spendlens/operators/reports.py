"""Per-user spending reports over the ledger.

All of them are grouped aggregates, which Spark runs as a partial
(map-side) aggregate followed by a final one, so a user holding a large
share of the ledger is combined before the shuffle rather than in one task.
Arrays are assembled from already-aggregated rows (one per category or
merchant), whose count per user is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.parse import MONEY_SUM

# Six-hour blocks of the day, in clock order (lower bound inclusive).
TIME_BUCKETS = ("Night (00–06)", "Morning (06–12)", "Afternoon (12–18)", "Evening (18–24)")


def is_credit() -> Column:
    """Credit rows: ``is_credit`` true; null counts as a debit."""
    return F.coalesce(F.col("is_credit"), F.lit(False))


def is_debit() -> Column:
    return ~is_credit()


def _ratio_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, 0 unless whole is positive."""
    return F.when(whole > 0, F.lit(100.0) * part.cast("double") / whole.cast("double")).otherwise(F.lit(0.0))


def category_debits(tx: DataFrame) -> DataFrame:
    """(user_id, category) rows with debit total and count, plus the user's debit total."""
    per_cat = (
        tx.where(is_debit())
        .groupBy("user_id", "category")
        .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("count"))
    )
    user_total = F.sum("total").over(Window.partitionBy("user_id"))
    return per_cat.withColumn("user_total", user_total)


def spend_by_category(tx: DataFrame) -> DataFrame:
    """Debits per user and category: total, count, mean and percent of the user's debits."""
    c = category_debits(tx)
    return c.select(
        "user_id",
        "category",
        F.col("total").cast(MONEY_SUM).alias("total"),
        F.col("count"),
        (F.col("total").cast("double") / F.col("count")).alias("avg"),
        _ratio_pct(F.col("total"), F.col("user_total")).alias("pct_of_total"),
    )


def spending_summary(tx: DataFrame) -> DataFrame:
    """Per user: income, spending, net, all rows and the mean debit (0 without debits)."""
    credit_amt = F.when(is_credit(), F.col("amount"))
    debit_amt = F.when(is_debit(), F.col("amount"))
    agg = tx.groupBy("user_id").agg(
        F.coalesce(F.sum(credit_amt), F.lit(0)).cast(MONEY_SUM).alias("total_income"),
        F.coalesce(F.sum(debit_amt), F.lit(0)).cast(MONEY_SUM).alias("total_spending"),
        F.count(F.lit(1)).alias("num_transactions"),
        F.count(debit_amt).alias("n_debits"),
    )
    return agg.select(
        "user_id",
        "total_income",
        "total_spending",
        (F.col("total_income") - F.col("total_spending")).cast(MONEY_SUM).alias("net"),
        "num_transactions",
        F.when(F.col("n_debits") > 0, F.col("total_spending").cast("double") / F.col("n_debits"))
        .otherwise(F.lit(0.0))
        .alias("avg_transaction"),
    )


def category_breakdown(tx: DataFrame) -> DataFrame:
    """Per user, a map from each debited category to its debit total (empty without debits)."""
    per_cat = tx.groupBy("user_id", "category").agg(
        F.sum(F.when(is_debit(), F.col("amount"))).alias("total"),
    )
    entry = F.when(F.col("total").isNotNull(), F.struct("category", F.col("total").cast(MONEY_SUM)))
    return per_cat.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("category_breakdown")
    )


def ledger_counts(tx: DataFrame) -> DataFrame:
    """Rows and anomalous rows (score > 0) per user, plus an overall row with a null user."""
    return tx.rollup("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.coalesce(F.col("anomaly_score") > 0, F.lit(False))).alias("anomalous"),
    )


def category_share(tx: DataFrame) -> DataFrame:
    """Per user and category ('' counts as Other): total of all amounts, percent and rank."""
    cat = F.when(F.col("category") == "", F.lit("Other")).otherwise(F.col("category"))
    per_cat = tx.groupBy("user_id", cat.alias("category")).agg(F.sum("amount").alias("total"))
    user = Window.partitionBy("user_id")
    ranked = Window.partitionBy("user_id").orderBy(F.col("total").desc(), F.col("category").asc())
    user_total = F.sum("total").over(user)
    return per_cat.select(
        "user_id",
        "category",
        F.col("total").cast(MONEY_SUM).alias("total"),
        F.when(user_total != 0, F.lit(100.0) * F.col("total").cast("double") / user_total.cast("double"))
        .otherwise(F.lit(0.0))
        .alias("percent"),
        F.row_number().over(ranked).alias("rank"),
    )


def daily_totals(tx: DataFrame) -> DataFrame:
    """Per user and calendar day of ``timestamp``: total, the user's day count and grand total."""
    per_day = tx.groupBy("user_id", F.to_date("timestamp").alias("day")).agg(
        F.sum("amount").alias("total")
    )
    user = Window.partitionBy("user_id")
    return per_day.select(
        "user_id",
        "day",
        F.col("total").cast(MONEY_SUM).alias("total"),
        F.count(F.lit(1)).over(user).alias("n_days"),
        F.sum("total").over(user).cast(MONEY_SUM).alias("grand_total"),
    )


def time_bucket(ts: Column) -> Column:
    """Label of the six-hour block holding the hour of ``ts``."""
    labels = F.array(*[F.lit(x) for x in TIME_BUCKETS])
    return F.element_at(labels, (F.floor(F.hour(ts) / 6) + 1).cast("int"))


def time_of_day_totals(tx: DataFrame) -> DataFrame:
    """Per user, total of all amounts in each six-hour block, in clock order; empty blocks omitted."""
    block = F.floor(F.hour("timestamp") / 6).cast("int")
    per = tx.where(F.col("timestamp").isNotNull()).groupBy("user_id", block.alias("block")).agg(
        F.sum("amount").alias("total")
    )
    labels = F.array(*[F.lit(x) for x in TIME_BUCKETS])
    return per.select(
        "user_id",
        F.element_at(labels, F.col("block") + 1).alias("bucket"),
        (F.col("block") + 1).alias("position"),
        F.col("total").cast(MONEY_SUM).alias("total"),
    )


def ledger_extent(tx: DataFrame) -> DataFrame:
    """Per user: sorted distinct categories, first and last timestamp, largest amount."""
    return tx.groupBy("user_id").agg(
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.max("amount").alias("max_amount"),
    )


def transaction_points(tx: DataFrame, category: str = "All") -> DataFrame:
    """One plotting record per transaction: day, six-hour bucket, amount, merchant and
    category ('' shown as Other).  ``category`` filters unless it is 'All'."""
    cat = F.when(F.col("category") == "", F.lit("Other")).otherwise(F.col("category"))
    out = tx.where(F.col("timestamp").isNotNull() & F.col("amount").isNotNull()).select(
        "id",
        "transaction_id",
        "user_id",
        "timestamp",
        F.to_date("timestamp").alias("day"),
        time_bucket(F.col("timestamp")).alias("time_bucket"),
        "amount",
        "merchant",
        cat.alias("category"),
    )
    if category != "All":
        out = out.where(F.col("category") == category)
    return out


def time_features(tx: DataFrame) -> DataFrame:
    """Hour, weekday (Monday 0), weekend and night flags from ``timestamp``."""
    hour = F.hour("timestamp")
    dow = F.weekday("timestamp")
    return tx.select(
        "id",
        hour.alias("hour_of_day"),
        dow.alias("day_of_week"),
        dow.isin(5, 6).alias("is_weekend"),
        hour.between(0, 5).alias("is_night"),
    )


def filter_transactions(tx: DataFrame, user_id: str, category: str | None = None,
                        is_anomaly: bool | None = None) -> DataFrame:
    """A user's rows, optionally one category and anomalous (score > 0) or not."""
    out = tx.where(F.col("user_id") == user_id)
    if category is not None:
        out = out.where(F.col("category") == category)
    if is_anomaly is not None:
        flagged = F.coalesce(F.col("anomaly_score") > 0, F.lit(False))
        out = out.where(flagged if is_anomaly else ~flagged)
    return out


def approx_distinct_merchants(tx: DataFrame) -> DataFrame:
    """Per user, the number of distinct merchant values (exact).

    Computed in two grouped steps: distinct (user, merchant) pairs, combined
    map-side before the shuffle, then a count per user.  Only distinct pairs
    cross the network, which costs no more than shipping per-user sketches,
    and the count is exact, including the small counts a sketch gets wrong.
    """
    pairs = tx.where(F.col("merchant").isNotNull()).select("user_id", "merchant").distinct()
    counted = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("distinct_merchants"))
    users = tx.select("user_id").distinct()
    return users.join(counted, "user_id", "left").select(
        "user_id", F.coalesce("distinct_merchants", F.lit(0)).cast("bigint").alias("distinct_merchants"))


def approx_amount_percentiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category, approximate 50th, 90th and 99th percentile of debit amounts.

    ``percentile_approx`` keeps a bounded quantile sketch per group (rank
    error about n / accuracy) and returns amounts that occur in the data.
    """
    pct = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = tx.where(is_debit()).groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), pct.alias("p")
    )
    return agg.select(
        "category",
        "n",
        F.col("p")[0].alias("p50"),
        F.col("p")[1].alias("p90"),
        F.col("p")[2].alias("p99"),
    )


def monthly_spend_trend(tx: DataFrame) -> DataFrame:
    """Per user and calendar month of ``transaction_date``: debit total and count, the
    previous active month's total, and the change against it (absolute and percent;
    percent null when there is no positive earlier total).

    Months are aggregated first, so the window that finds the previous month runs
    over one row per user and month.
    """
    month = F.trunc(F.to_date("transaction_date"), "month")
    per = tx.where(is_debit()).groupBy("user_id", month.alias("month")).agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("count"))
    prev = F.lag("total").over(Window.partitionBy("user_id").orderBy("month"))
    out = per.withColumn("_prev", prev)
    return out.select(
        "user_id", "month",
        F.col("total").cast(MONEY_SUM).alias("total"),
        "count",
        F.col("_prev").cast(MONEY_SUM).alias("previous_total"),
        (F.col("total") - F.col("_prev")).cast(MONEY_SUM).alias("change"),
        F.when(F.col("_prev") > 0,
               F.lit(100.0) * (F.col("total") - F.col("_prev")).cast("double") / F.col("_prev").cast("double")
               ).alias("change_pct"),
    )
