"""Written insights per user.

Every insight is a row ``(user_id, rank, type, title, description, category,
merchant, amount, count, severity, transaction_id)``.  Text is assembled
with Spark string functions; money has two decimals, percents none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.fmt import money_text, whole_text
from spendlens.functions.text import title_case
from spendlens.operators.ranking import top_k
from spendlens.operators.reports import is_debit

INSIGHT_COLUMNS = (
    "user_id", "rank", "type", "title", "description", "category", "merchant",
    "amount", "count", "severity", "transaction_id",
)
_TYPES = {
    "category": "string", "merchant": "string", "amount": "double", "count": "bigint",
    "severity": "string", "transaction_id": "string",
}


def _shape(df: DataFrame, **cols: Column) -> DataFrame:
    """Project to the insight columns; absent ones are typed nulls."""
    out = []
    for name in INSIGHT_COLUMNS:
        if name in cols:
            c = cols[name]
        elif name in ("user_id", "rank"):
            c = F.col(name)
        else:
            c = F.lit(None)
        if name in _TYPES:
            c = c.cast(_TYPES[name])
        out.append(c.alias(name))
    return df.select(*out)


def insight_top_categories(tx: DataFrame, k: int = 3) -> DataFrame:
    """Spending summaries for each user's ``k`` largest debit categories."""
    per = tx.where(is_debit()).groupBy("user_id", "category").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n")
    )
    user_total = F.sum("total").over(Window.partitionBy("user_id"))
    per = per.withColumn("_user_total", user_total)
    t = top_k(per, ["user_id"], [F.col("total").desc(), F.col("category").asc()], k)
    pct = F.when(F.col("_user_total") > 0,
                 F.lit(100.0) * F.col("total").cast("double") / F.col("_user_total").cast("double")
                 ).otherwise(F.lit(0.0))
    mean = F.col("total").cast("double") / F.col("n")
    desc = F.concat(
        F.lit("You spent €"), money_text(F.col("total")), F.lit(" on "), F.col("category"),
        F.lit(" ("), whole_text(pct), F.lit("% of total spending) across "), F.col("n").cast("string"),
        F.lit(" transactions. Average: €"), money_text(mean), F.lit(" per transaction."),
    )
    return _shape(
        t,
        type=F.lit("spending_summary"),
        title=F.concat(F.col("category"), F.lit(" Spending")),
        description=desc,
        category=F.col("category"),
        amount=F.col("total"),
        count=F.col("n"),
    )


def insight_top_merchants(tx: DataFrame, k: int = 3) -> DataFrame:
    """Top-merchant insights for each user's ``k`` largest debit merchants (merchant alone)."""
    per = tx.where(is_debit()).groupBy("user_id", "merchant").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n")
    )
    t = top_k(per, ["user_id"], [F.col("total").desc(), F.col("merchant").asc()], k)
    m = title_case(F.col("merchant"))
    desc = F.concat(
        F.lit("You spent €"), money_text(F.col("total")), F.lit(" at "), m, F.lit(" across "),
        F.col("n").cast("string"), F.lit(" visits. Average: €"),
        money_text(F.col("total").cast("double") / F.col("n")), F.lit(" per visit."),
    )
    return _shape(
        t,
        type=F.lit("top_merchant"),
        title=F.concat(F.lit("Top Merchant: "), m),
        description=desc,
        merchant=F.col("merchant"),
        amount=F.col("total"),
        count=F.col("n"),
    )


def insight_unusual_amounts(tx: DataFrame, k: int = 3) -> DataFrame:
    """Alerts for each user's first ``k`` rows carrying the stored amount flag
    (ordered by created_at, then id), not the largest."""
    flagged = tx.where(F.coalesce(F.col("is_amount_anomaly"), F.lit(False)))
    t = top_k(flagged, ["user_id"], [F.col("created_at").asc(), F.col("id").asc()], k)
    desc = F.concat(
        F.lit("Transaction of €"), money_text(F.col("amount")), F.lit(" at "), title_case(F.col("merchant")),
        F.lit(" is significantly higher than your typical "), F.col("category"), F.lit(" spending."),
    )
    return _shape(
        t,
        type=F.lit("anomaly_alert"),
        title=F.lit("Unusual Amount Detected"),
        description=desc,
        category=F.col("category"),
        merchant=F.col("merchant"),
        amount=F.col("amount"),
        severity=F.lit("high"),
        transaction_id=F.col("transaction_id"),
    )


def insight_repeated_charges(tx: DataFrame, k: int = 2) -> DataFrame:
    """Alerts for the first ``k`` merchants, in name order, with stored frequency flags."""
    per = tx.where(F.coalesce(F.col("is_frequency_anomaly"), F.lit(False))).groupBy(
        "user_id", "merchant").agg(F.count(F.lit(1)).alias("n"))
    t = top_k(per, ["user_id"], [F.col("merchant").asc()], k)
    desc = F.concat(
        F.lit("Multiple charges ("), F.col("n").cast("string"), F.lit(") from "), title_case(F.col("merchant")),
        F.lit(" detected. Please verify these are not duplicates."),
    )
    return _shape(
        t,
        type=F.lit("anomaly_alert"),
        title=F.lit("Repeated Charges Detected"),
        description=desc,
        merchant=F.col("merchant"),
        count=F.col("n"),
        severity=F.lit("medium"),
    )


def insight_weekend(tx: DataFrame, ratio: float = 1.2) -> DataFrame:
    """A trend insight when amount per active weekend day exceeds ``ratio`` times the
    amount per active weekday (stored is_weekend; credits included)."""
    day = F.to_date("transaction_date")
    wk = F.col("is_weekend")
    agg = tx.groupBy("user_id").agg(
        F.sum(F.when(wk, F.col("amount"))).alias("_we_sum"),
        F.count_distinct(F.when(wk, day)).alias("_we_days"),
        F.sum(F.when(~wk, F.col("amount"))).alias("_wd_sum"),
        F.count_distinct(F.when(~wk, day)).alias("_wd_days"),
    )
    we = F.col("_we_sum").cast("double") / F.col("_we_days")
    wd = F.col("_wd_sum").cast("double") / F.col("_wd_days")
    a = agg.where((F.col("_we_days") > 0) & (F.col("_wd_days") > 0)).select(
        "user_id", we.alias("we"), wd.alias("wd"))
    a = a.where((F.col("wd") > 0) & (F.col("we") > F.lit(ratio) * F.col("wd")))
    pct = (F.col("we") / F.col("wd") - 1) * 100
    desc = F.concat(
        F.lit("You spend "), whole_text(pct), F.lit("% more on weekends (€"), money_text(F.col("we")),
        F.lit("/day) compared to weekdays (€"), money_text(F.col("wd")), F.lit("/day)."),
    )
    return _shape(
        a.withColumn("rank", F.lit(1)),
        type=F.lit("trend"),
        title=F.lit("Weekend Spending Pattern"),
        description=desc,
        amount=F.col("we"),
    )


def insight_late_night(tx: DataFrame, more_than: int = 5) -> DataFrame:
    """A trend insight when more than ``more_than`` rows have stored is_night true."""
    agg = tx.where(F.coalesce(F.col("is_night"), F.lit(False))).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    a = agg.where(F.col("n") > more_than)
    desc = F.concat(
        F.lit("You made "), F.col("n").cast("string"), F.lit(" transactions late at night (12am-6am), totaling €"),
        money_text(F.col("total")), F.lit(". Consider reviewing these for accuracy."),
    )
    return _shape(
        a.withColumn("rank", F.lit(1)),
        type=F.lit("trend"),
        title=F.lit("Late-Night Transactions"),
        description=desc,
        amount=F.col("total"),
        count=F.col("n"),
    )


def generate_insights(tx: DataFrame) -> DataFrame:
    """All insights per user in a fixed order: top categories, top merchants, unusual
    amounts, repeated charges, weekend and late-night trends (at most 13 per user).
    ``position`` numbers them from 1 within the user."""
    parts = [
        insight_top_categories(tx), insight_top_merchants(tx), insight_unusual_amounts(tx),
        insight_repeated_charges(tx), insight_weekend(tx), insight_late_night(tx),
    ]
    tagged = None
    for section, p in enumerate(parts):
        p = p.withColumn("_section", F.lit(section))
        tagged = p if tagged is None else tagged.unionByName(p)
    w = Window.partitionBy("user_id").orderBy("_section", "rank")
    out = tagged.withColumn("position", F.row_number().over(w))
    return out.select("user_id", "position", *INSIGHT_COLUMNS[2:])
