"""Per-user sorts, limits and top-k.

Each is ``row_number`` over a window partitioned by user and filtered to
``<= k``.  Spark plans that as a ``WindowGroupLimit``: every map task keeps at
most ``k`` rows per user before the shuffle, so a user with a huge ledger
sends ``k`` rows per task, not all its rows.  Ties are broken by a total
order, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.parse import MONEY_SUM
from spendlens.operators.reports import is_debit


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition in ``order``, numbered from 1."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def recent_transactions(tx: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` newest rows by transaction_date (ties: transaction_id)."""
    t = top_k(tx, ["user_id"], [F.col("transaction_date").desc(), F.col("transaction_id").asc()], k)
    return t.select("user_id", "rank", "transaction_id", "transaction_date", "amount", "merchant", "category")


def rank_by_amount(tx: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` largest ('desc') and ``k`` smallest ('asc') amounts, credits included."""
    cols = ["user_id", "transaction_id", "amount", "merchant"]
    base = tx.select(*cols)
    desc = top_k(base, ["user_id"], [F.col("amount").desc(), F.col("transaction_id").asc()], k)
    asc = top_k(base, ["user_id"], [F.col("amount").asc(), F.col("transaction_id").asc()], k)
    pick = ["user_id", "direction", "rank", "transaction_id", "amount", "merchant"]
    return desc.withColumn("direction", F.lit("desc")).select(*pick).unionByName(
        asc.withColumn("direction", F.lit("asc")).select(*pick)
    )


def page_transactions(tx: DataFrame, page: int = 1, page_size: int = 50) -> DataFrame:
    """One page per user, newest transaction_date first (ties: transaction_id), with the
    user's total row count.  Rows with an empty id, merchant or category are dropped after
    paging, so a page may be short; ``position`` is the place before dropping."""
    if page < 1:
        raise ValueError("page starts at 1")
    if not 1 <= page_size <= 10_000:
        raise ValueError("page_size must be between 1 and 10000")
    lo, hi = (page - 1) * page_size + 1, page * page_size
    order = [F.col("transaction_date").desc(), F.col("transaction_id").asc()]
    taken = top_k(tx, ["user_id"], order, hi, rank_col="position").where(F.col("position") >= lo)
    totals = tx.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    kept = taken.where(
        (F.col("transaction_id") != "") & (F.col("merchant") != "") & (F.col("category") != "")
    )
    return kept.join(totals, "user_id").select(
        "user_id", "position", "transaction_id", "transaction_date", "amount", "merchant", "category", "total"
    )


def top_merchants(tx: DataFrame, k: int = 10) -> DataFrame:
    """Per user, the ``k`` (merchant, category) pairs with the largest debit totals
    (ties: merchant, then category)."""
    per = tx.where(is_debit()).groupBy("user_id", "merchant", "category").agg(
        F.sum("amount").cast(MONEY_SUM).alias("total"), F.count(F.lit(1)).alias("count")
    )
    t = top_k(per, ["user_id"], [F.col("total").desc(), F.col("merchant").asc(), F.col("category").asc()], k)
    return t.select("user_id", "rank", "merchant", "category", "total", "count")
