"""Choose how often each document is used so that every source gets its share of words.

Entropy balancing keeps the rates of documents as even as the shares allow: among
all rates between 0 and ``MOST`` that give each source its number of words, it
takes those of highest entropy.  They have a closed form, an exponential tilt by
document size with one factor per source, and the factors are found by Newton
steps on the convex dual.  A step only needs sums over (source, size) groups, which
are far fewer than documents.  Rates then become whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.tables import documents, stage

#: No document is used more often than this.
MOST = 2
#: Weights of the sources in the order of their names, starting over after the last.
WEIGHTS = (3, 1, 2)
#: Words taken altogether, as a multiple of all words.
TOTAL = 1.5
#: Parts in which the documents of one source and size are ranked.
PARTS = 1024
#: Newton steps end when every source is this close to its target, as a share of it.
CLOSE, STEPS = 1e-7, 60


def n_words() -> Column:
    """Words of ``text``: runs of characters other than space and tab to carriage return."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(groups: DataFrame) -> DataFrame:
    """Rows (source, source_size, target): words wanted from each source.

    ``TOTAL`` times all words are shared by weight.  A source stops at ``MOST``
    times its own size and the others share what it leaves, again by weight.
    """
    sources = groups.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    everyone = Window.partitionBy(F.lit(1))
    fullest = everyone.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, onward = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    return (
        sources.select("source", "source_size", weight.alias("weight"), (MOST * F.col("source_size")).alias("full"))
        .withColumn("wanted", TOTAL * F.sum("source_size").over(everyone))
        .withColumn("if_full", F.coalesce(F.sum("full").over(upto), F.lit(0)) + F.col("full") / F.col("weight") * F.sum("weight").over(onward))
        .withColumn("is_full", F.col("if_full") <= F.col("wanted"))
        .withColumn("left", F.col("wanted") - F.sum(F.when(F.col("is_full"), F.col("full")).otherwise(0)).over(everyone))
        .withColumn("shares", F.sum(F.when(~F.col("is_full"), F.col("weight"))).over(everyone))
        .select("source", "source_size", F.when(F.col("is_full"), F.col("full")).otherwise(F.col("left") * F.col("weight") / F.col("shares")).cast("double").alias("target"))
    )


def _rate() -> Column:
    """The tilted rate; a factor of 0 uses each document half of ``MOST`` times."""
    return MOST / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("unit")))


def balance(groups: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``unit`` and ``tilt``, the solution of the dual for each source."""
    mean = F.sum(F.col("size") * F.col("n")) / F.sum("n")
    unit = groups.groupBy("source").agg(F.greatest(mean, F.lit(1.0)).alias("unit"))
    start = F.when(F.col("target") >= MOST * F.col("source_size"), F.lit(1e12)).otherwise(0.0)
    none = F.lit(None).cast("double")
    state = targets.join(unit, targets["source"].eqNullSafe(unit["source"])).drop(unit["source"])
    state = stage(state.withColumns({"tilt": start, "low": none, "high": none}), "mix-step")
    for _ in range(STEPS):
        joined = groups.join(state.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        words = F.col("n") * F.col("size") * _rate()
        steps = joined.groupBy("of").agg(
            (F.sum(words) - F.first("target")).alias("over"),
            F.sum(words * (1 - _rate() / MOST) * F.col("size") / F.col("unit")).alias("slope"),
        )
        state = stage(_newton_step(state.drop("over").join(steps, F.col("source").eqNullSafe(F.col("of")))), "mix-step")
        if not state.where(F.abs("over") > CLOSE * F.col("target")).limit(1).count():
            break
    return state.select("source", "source_size", "target", "unit", "tilt")


def _newton_step(state: DataFrame) -> DataFrame:
    """Move each unsolved tilt; a step out of the known interval goes to its middle instead."""
    tilt, over = F.col("tilt"), F.col("over")
    solved = F.abs(over) <= CLOSE * F.col("target")
    low, high = F.when(over < 0, tilt).otherwise(F.col("low")), F.when(over > 0, tilt).otherwise(F.col("high"))
    reach = 2 * (1 + F.abs(tilt))
    to = F.coalesce(tilt - over / F.nullif(F.col("slope"), F.lit(0.0)), tilt - F.signum(over) * reach)
    to = F.greatest(F.least(to, tilt + reach), tilt - reach)
    outside = (to <= low) | (to >= high)
    to = F.when(F.coalesce(outside, F.lit(False)), F.coalesce((low + high) / 2, to)).otherwise(to)
    return state.select(
        "source", "source_size", "target", "unit", F.when(solved, tilt).otherwise(to).alias("tilt"),
        low.alias("low"), high.alias("high"), "over",
    )


def group_copies(groups: DataFrame, balanced: DataFrame) -> DataFrame:
    """Copies taken from each (source, size) group, whole and close to the source's target."""
    balanced = balanced.withColumnRenamed("source", "of")
    rows = groups.join(balanced, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    source = Window.partitionBy("source")
    down = source.orderBy(F.desc("size"))
    upto, before = down.rowsBetween(Window.unboundedPreceding, 0), down.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("sum", F.sum(F.col("n") * _rate()).over(upto))
    rows = rows.withColumn("copies", F.floor(F.col("sum") + 0.5) - F.floor(F.coalesce(F.lag("sum").over(down), F.lit(0.0)) + 0.5))
    for _ in range(3):  # give or take what rounding left over, largest documents that fit first
        rows = rows.withColumn("rest", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
        room = F.when(F.col("rest") > 0, MOST * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
        rows = rows.withColumn("room", F.when((F.col("size") > 0) & (F.col("size") <= F.abs("rest")), room).otherwise(0))
        used = F.coalesce(F.sum(F.col("room") * F.col("size")).over(before), F.lit(0))
        fit = F.floor((F.abs("rest") - used) / F.greatest("size", F.lit(1)))
        change = F.signum("rest") * F.greatest(F.least(F.col("room"), fit), F.lit(0))
        rows = rows.withColumn("copies", (F.col("copies") + change).cast("long"))
    return rows.select("source", "size", "n", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, sized: DataFrame | None = None) -> DataFrame:
    """Rows (row, doc_id, size, source_size, target, copies), one per input row.

    ``row`` is the input row.  Null texts have size 0; documents without a source
    form one, the last.  Documents of one source and size are told apart only by
    a hash of ``doc_id``, so reruns agree.  ``sized`` may give (source, size) of
    all documents if that is already known; else the texts are read for it.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", n_words().alias("size") if sized is None else "size")
    groups = (rows if sized is None else sized).groupBy("source", "size").agg(F.count("*").alias("n"))
    groups = stage(groups, "mix-groups")
    copies = stage(group_copies(groups, balance(groups, source_targets(groups))), "mix-copies")

    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    cell = ["source", "size", "part"]
    parts = (rows if sized is None else rows.select(*cell)).groupBy(*cell).agg(F.count("*").alias("in_part"))
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("in_part").over(earlier), F.lit(0))).drop("in_part")
    parts = parts.withColumnsRenamed({"source": "of", "size": "of_size", "part": "of_part"})
    parts = parts.join(copies, F.col("of").eqNullSafe(F.col("source")) & (F.col("of_size") == F.col("size")))
    parts = parts.select("of", "of_size", "of_part", "before", "n", "source_size", "target", F.col("copies").alias("of_copies"))

    ranked = rows.withColumn("nth", F.row_number().over(Window.partitionBy(*cell).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")))
    placed = ranked.join(
        parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")) & (F.col("part") == F.col("of_part"))
    )
    own = F.floor(F.col("of_copies") / F.col("n")) + (F.col("before") + F.col("nth") <= F.col("of_copies") % F.col("n")).cast("long")
    return placed.select("row", "doc_id", "size", "source_size", "target", own.alias("copies"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a balanced mix takes from every document."""
    sized = stage(documents(spark, tables_dir).select("doc_id", "source", n_words().alias("size")), "document-sizes")
    return mix_sources(sized, sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def repeated_by_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix uses it."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.select(F.explode(F.expr("array_repeat(row, cast(copies as int))")).alias("row")).select("row.*")
