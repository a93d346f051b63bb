"""Spending compared over time, with other users and between statements.

Each report first shrinks the rows to one per month, per value or per line
content, so the windows and joins after that see small groups, also for a
user or a category that holds a large share of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.parse import MONEY, MONEY_SUM, parse_amount
from spendlens.functions.text import is_blank, strip_ws
from spendlens.operators.reports import is_debit
from spendlens.operators.statements import FILE_KEY, first_per_id, has_id

MIN_MONTHS = 3
MIN_OVERLAP = 0.25
# Widths of the nested value ranges in which ``count_below`` adds up: a range of
# 10.00 holds at most 1,000 different amounts, and one of 10,000.00 a thousand of these.
VALUE_RANGES = (10, 10_000)


def recurring_spending(tx: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Runs of consecutive months in which a user paid the same merchant.

    Within a run, the number of the month minus its rank among the user's months at
    the merchant stays the same.  ``ongoing`` tells whether the run reaches the
    user's latest month with any transaction, credits included.
    """
    month = F.trunc(F.to_date("transaction_date"), "month")
    latest = tx.groupBy("user_id").agg(F.max(month).alias("latest_month"))
    monthly = tx.where(is_debit()).groupBy("user_id", "merchant", month.alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total"))
    rank = F.row_number().over(Window.partitionBy("user_id", "merchant").orderBy("month"))
    runs = (
        monthly.withColumn("run", F.year("month") * 12 + F.month("month") - rank)
        .groupBy("user_id", "merchant", "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
            F.sum("payments").alias("payments"),
            F.sum("total").cast(MONEY_SUM).alias("total"),
        )
        .where(F.col("months") >= min_months)
    )
    return runs.join(latest, "user_id").select(
        "user_id", "merchant", "first_month", "last_month", "months", "payments", "total",
        (F.col("total").cast("double") / F.col("months")).alias("monthly"),
        (F.col("last_month") == F.col("latest_month")).alias("ongoing"),
    )


def count_below(counts: DataFrame, group: str, value: str, n: str, ranges: tuple[int, ...] = VALUE_RANGES) -> DataFrame:
    """Add ``below``: how many items of a group have a smaller value.

    ``counts`` has one row per group and value.  Values are added up inside nested
    ranges and each range starts from the sum of those before it, so no task sorts
    a whole group.
    """
    levels = [F.floor(F.col(value) / width).alias(f"_range{k}") for k, width in enumerate(ranges)]
    out = counts.select("*", *levels)
    before = lambda within, order: Window.partitionBy(group, *within).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    total = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    out = out.withColumn("below", total(n, before(["_range0"], value)))
    names = [f"_range{k}" for k in range(len(ranges))]
    for k, name in enumerate(names):
        above = names[k + 1 : k + 2]
        sums = out.groupBy(group, name, *above).agg(F.sum(n).alias("_n"))
        sums = sums.select(group, name, total("_n", before(above, name)).alias("_earlier"))
        out = out.join(sums, [group, name]).withColumn("below", F.col("below") + F.col("_earlier")).drop("_earlier")
    return out.drop(*names)


def peer_spending(tx: DataFrame) -> DataFrame:
    """Each user's monthly spending per category beside that of all users who spend on it.

    ``monthly`` is the debit total over the number of the user's months with any
    transaction.  ``percentile`` is the share of peers who spend less.  Median and
    percentile are exact: they come from the number of users per amount.
    """
    months = tx.groupBy("user_id").agg(
        F.count_distinct(F.trunc(F.to_date("transaction_date"), "month")).cast("decimal(9,0)").alias("months"))
    totals = tx.where(is_debit()).groupBy("user_id", "category").agg(F.sum("amount").cast(MONEY_SUM).alias("total"))
    users = totals.join(months, "user_id").select(
        "user_id", "category", F.round(F.col("total") / F.col("months"), 2).cast(MONEY_SUM).alias("monthly"))
    counts = count_below(
        users.groupBy("category", "monthly").agg(F.count(F.lit(1)).alias("n")), "category", "monthly", "n")
    peers = counts.groupBy("category").agg(F.sum("n").alias("peers"))
    ranked = counts.join(peers, "category")
    holds = lambda place: (F.col("below") < place) & (place <= F.col("below") + F.col("n"))
    middle = [F.max(F.when(holds(place), F.col("monthly"))) for place in (
        F.floor((F.col("peers") + 1) / 2), F.floor(F.col("peers") / 2) + 1)]
    medians = ranked.groupBy("category").agg(((middle[0] + middle[1]).cast("double") / 2).alias("peer_median"))
    return users.join(ranked.join(medians, "category"), ["category", "monthly"]).select(
        "user_id", "category", "monthly", "peers", "peer_median",
        (F.lit(100.0) * F.col("below") / F.col("peers")).alias("percentile"),
    )


def transaction_history(lines: DataFrame) -> DataFrame:
    """Every version of each transaction that a user's statements stated, and when it was valid.

    Per file the first usable line of an id counts.  Successive files that state the
    same amount and merchant are one version; going back to earlier values starts a new one.
    """
    amount, merchant = parse_amount(F.col("amount")), strip_ws(F.col("merchant"))
    usable = lines.where(has_id() & ~is_blank(F.col("merchant")) & amount.isNotNull())
    stated = first_per_id(usable).select(
        "user_id", F.col("tid").alias("transaction_id"), "filename", "arrived_at",
        amount.cast(MONEY).alias("amount"), merchant.alias("merchant"))
    key = ["user_id", "transaction_id"]
    in_order = Window.partitionBy(*key).orderBy("arrived_at", "filename")
    same = (F.lag("amount").over(in_order) == F.col("amount")) & (F.lag("merchant").over(in_order) == F.col("merchant"))
    versions = (
        stated.withColumn("new", F.when(same, 0).otherwise(1))
        .withColumn("version", F.sum("new").over(in_order).cast("int"))
        .groupBy(*key, "version", "amount", "merchant")
        .agg(F.min("arrived_at").alias("valid_from"), F.count(F.lit(1)).alias("files"))
    )
    following = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("version"))
    return versions.select(*key, "version", "amount", "merchant", "valid_from", following.alias("valid_to"), "files")


def overlapping_statements(lines: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Pairs of a user's files of which one repeats at least a quarter of the other's lines.

    Lines match by date, merchant and amount as text, each at most once; ids play no
    part.  Only files that share a line meet, and each pair meets once per shared content.
    """
    content = [strip_ws(F.col(c)) for c in ("transaction_date", "merchant", "amount")]
    known = lines.where(F.forall(F.array(*content), lambda value: F.coalesce(value != "", F.lit(False))))
    counts = known.groupBy(*FILE_KEY, F.struct(*content).alias("content")).agg(
        F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("arrived_at"))
    files = counts.groupBy(*FILE_KEY).agg(F.sum("n").alias("size"))
    side = lambda of: counts.select(
        "user_id", "content", F.col("n").alias(f"{of}_n"), F.struct("arrived_at", "filename").alias(of))
    pairs = (
        side("first").join(side("second"), ["user_id", "content"])
        .where(F.col("first") < F.col("second"))
        .groupBy("user_id", F.col("first.filename").alias("first_file"), F.col("second.filename").alias("second_file"))
        .agg(F.sum(F.least("first_n", "second_n")).alias("shared"))
    )
    for of in ("first", "second"):
        sizes = files.select("user_id", F.col("filename").alias(f"{of}_file"), F.col("size").alias(f"{of}_size"))
        pairs = pairs.join(sizes, ["user_id", f"{of}_file"])
    overlap = F.col("shared") / F.least("first_size", "second_size")
    return pairs.withColumn("overlap", overlap).where(F.col("overlap") >= min_overlap).select(
        "user_id", "first_file", "second_file", "shared", "overlap")
