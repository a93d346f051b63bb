"""Group documents whose sets of word n-grams are nearly equal.

The join follows vertical partitioning.  All n-grams have one global order,
roughly rarest first, and each set is read in that order.

* Similar sets must agree on some of their first n-grams, so only those few are
  compared to find candidates (``_prefixes``).
* The order is cut into fragments.  A candidate pair's overlap is counted in
  each fragment by itself and the parts are summed (``_overlaps``), so no task
  holds the whole set of a very long document.

Documents with equal sets form one class and are compared once.  Only groups
matter here, so documents already known to belong together need no comparison:
each class first meets only the one it shares most with, and after that all pairs
from different groups, of which few are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import text_arrays as ta
from spendlens.llm.components import components
from spendlens.llm.shared_hashes import PACK, shared_hashes
from spendlens.llm.tables import documents, key_of, map_batches, stage

#: Fragments of the global order; a power of two.
FRAGMENTS = 8
#: N-grams on which two prefixes must agree at least.
AGREE = 6
#: The most frequent n-grams, which come last in the order, and how often a
#: task must see one to report it.
FREQUENT, SEEN = 100_000, 2


def shingles(block: ta.Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, lower-cased, as hashes with their text number."""
    lowered = ta.Block(block.first, ta.LOWER[block.data], block.offsets)
    found = ta.words(lowered)
    hashed, texts = ta.hashes(lowered.data, found), found.texts()
    keys, start = ta.windows(hashed, found, size)
    parts = [(keys, texts[start])]
    count = found.counts()
    for n in range(1, size):  # a shorter text is one n-gram
        if (count == n).any():
            keys, start = ta.windows(hashed, found, n)
            short = count[texts[start]] == n
            parts.append((keys[short], texts[start[short]]))
    keys, texts = map(np.concatenate, zip(*parts))
    _, first = np.unique(ta.within(keys, texts), return_index=True)
    first = first[np.argsort(texts[first], kind="stable")]
    return keys[first], texts[first]


def set_hashes(keys: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The size of each text's set and one hash of the whole set."""
    size = np.bincount(texts, minlength=n)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ta.mix(keys), dtype=np.uint64)])
    end = np.cumsum(size)
    return size, ta.mix(total[end] - total[end - size] + size.astype(np.uint64)).view(np.int64)


def _frequent(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of the most frequent n-grams, most frequent first."""

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def report() -> pa.RecordBatch:
            keys, count = np.unique(np.concatenate(kept or [np.zeros(0, np.uint64)]), return_counts=True)
            many = count >= SEEN
            return pa.RecordBatch.from_pydict({"hash": keys[many].view(np.int64), "n": count[many]})

        for batch in batches:
            for block in ta.blocks(batch["text"]):
                kept.append(shingles(block, size)[0])
                if sum(map(len, kept)) >= PACK:
                    yield report()
                    kept.clear()
        yield report()

    counted = docs.select("text").mapInArrow(often, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "hash").limit(FREQUENT).select("hash").toArrow()
    return top["hash"].to_numpy().view(np.uint64)


def _prefixes(batch: pa.RecordBatch, size: int, percent: int, frequent: np.ndarray):
    """The first n-grams of each set, enough to hold ``AGREE`` of those shared with any similar set."""
    ordered = np.argsort(frequent)
    for block in ta.blocks(batch["text"]):
        keys, texts = shingles(block, size)
        if not len(keys):
            continue
        n, whole = set_hashes(keys, texts, len(block))
        rank = keys >> np.uint64(1)
        at = np.minimum(np.searchsorted(frequent[ordered], keys), max(len(frequent) - 1, 0))
        if len(frequent):
            hit = frequent[ordered][at] == keys
            rank[hit] = np.uint64(2**64 - 1) - ordered[at[hit]].astype(np.uint64)
        order = np.lexsort((rank, texts))
        place = np.arange(len(keys)) - np.repeat(np.cumsum(n) - n, n)
        take = order[place < np.repeat(n - (percent * n + 99) // 100 + AGREE, n)]
        yield whole[texts[take]], keys[take]


def _overlaps(pairs: DataFrame, docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of classes that are similar enough, by exact count."""

    def fragments(batch: pa.RecordBatch) -> Iterator[dict]:
        wanted = batch["class"].to_numpy()
        for block in ta.blocks(batch["text"]):
            keys, texts = shingles(block, size)
            _, whole = set_hashes(keys, texts, len(block))
            right = whole == wanted[block.first : block.first + len(block)]
            keys, texts = keys[right[texts]], texts[right[texts]]
            group = texts * FRAGMENTS + (keys >> np.uint64(64 - FRAGMENTS.bit_length() + 1)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            group, keys = group[order], keys[order]
            cut = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, int)
            yield {
                "class": wanted[block.first + group[cut] // FRAGMENTS],
                "fragment": (group[cut] % FRAGMENTS).astype(np.int32),
                "grams": pa.ListArray.from_arrays(
                    pa.array(np.append(cut, len(group)).astype(np.int32)), pa.array(keys.view(np.int64))
                ),
            }

    needed = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    texts = docs.join(classes.join(needed, "class").select("class", F.col("first").alias("key")), "key")
    sets = map_batches(texts.select("class", "text"), fragments, "class long, fragment int, grams array<long>")
    sets = stage(sets.dropDuplicates(["class", "fragment"]), "ngram-fragments")
    one = sets.select(F.col("class").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    two = sets.select(F.col("class").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    parts = pairs.join(one, "b").join(two, ["a", "fragment"])
    shared = F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("shared")
    counted = parts.groupBy("a", "b", "n_a", "n_b").agg(shared)
    return counted.where(F.expr(f"100 * shared >= {percent} * (n_a + n_b - shared)")).select("a", "b")


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one per input row.

    Words are lower-cased (A-Z only); a text's set holds its distinct n-grams of
    ``size`` words, or its whole word sequence if it is shorter.  Two documents
    are linked when their sets' intersection is at least ``percent`` percent of
    their union; ``component_id`` is the smallest ``doc_id`` reachable by links.
    A null text or one without words is linked with nothing.  Rows without a
    ``doc_id`` take part, but name a group only if no member has one (then null).
    """
    docs = docs.select("doc_id", key_of().alias("key"), "text")

    def described(batch: pa.RecordBatch) -> Iterator[dict]:
        for block in ta.blocks(batch["text"]):
            n, whole = set_hashes(*shingles(block, size), len(block))
            yield {
                "doc_id": batch["doc_id"].slice(block.first, len(block)),
                "n_shingles": n,
                "class": pa.array(whole, mask=n == 0),
            }

    described_docs = stage(
        map_batches(docs.select("doc_id", "text"), described, "doc_id long, n_shingles long, class long"), "ngram-sets"
    )
    classes = (
        described_docs.where("class is not null").groupBy("class")
        .agg(F.min(key_of()).alias("first"), F.first("n_shingles").alias("n"))
    )
    groups = _linked_classes(docs.select("key", "text"), stage(classes, "ngram-classes"), size, percent)
    named = (
        classes.join(groups, classes["class"] == groups["node"], "left")
        .select("class", "first", F.coalesce("component", "class").alias("component"))
    )
    lowest = named.groupBy("component").agg(F.min("first").alias("lowest"))
    named = named.join(lowest, "component").select(F.col("class").alias("of"), "lowest")
    component = F.when(F.col("class").isNull(), F.col("doc_id")).when(F.col("lowest") < 2**63 - 1, F.col("lowest"))
    return (
        described_docs.join(named, F.col("class") == F.col("of"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
    )


def _linked_classes(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Rows (node, component) for each class linked with another."""
    prefixes = partial(_prefixes, size=size, percent=percent, frequent=_frequent(docs, size))
    shared = stage(shared_hashes(docs, prefixes), "ngram-prefixes")
    shared = shared.join(shared.groupBy("owner").agg(F.count("*").alias("held")), "owner")
    shared = shared.join(classes.select(F.col("class").alias("owner"), "n"), "owner")

    shared = stage(shared, "ngram-shared")

    pairs = stage(_pairs_with_hub(shared, percent), "ngram-pairs")
    links = stage(_overlaps(pairs, docs, classes, size, percent), "ngram-links")
    placed = stage(_in_several_groups(shared, components(links)), "ngram-mixed")
    rest = stage(_pairs_between_groups(placed, percent), "ngram-pairs")
    return components(links.union(_overlaps(rest, docs, classes, size, percent)))


def _fitting(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets whose sizes allow them to be similar enough."""
    return pairs.where(F.expr(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"))


def _pairs_with_hub(shared: DataFrame, percent: int) -> DataFrame:
    """Pair each class with one other that it shares most with.

    Per n-gram only one class is offered: the one that shares most of its own
    first n-grams with anyone, which is the least altered copy of a text.
    """
    hub = shared.groupBy("hash").agg(F.min(F.struct(-F.col("held"), "owner", "n")).alias("hub"))
    met = shared.join(hub, "hash").where("owner <> hub.owner").select(
        F.col("hub.owner").alias("a"), F.col("owner").alias("b"), F.col("hub.n").alias("n_a"), F.col("n").alias("n_b")
    )
    met = _fitting(met, percent).groupBy("a", "b", "n_a", "n_b").count()
    best = met.groupBy("b", "n_b").agg(F.max(F.struct("count", "a", "n_a")).alias("best"))
    lists = shared.groupBy("owner").agg(F.collect_set("hash").alias("grams"))
    return _agreeing(best.select("best.a", "b", "best.n_a", "n_b"), stage(lists, "ngram-lists"), percent)


def _needed(percent: int) -> str:
    """How many first n-grams two similar sets have in common at least, as SQL.

    Similar sets share at least ``overlap`` n-grams.  At most as many of these can
    lie behind either prefix as the prefix leaves out; the rest are first n-grams
    of both.
    """
    overlap = f"ceil({percent} * (n_a + n_b) / {100 + percent})"
    return f"least({overlap}, {overlap} - ceil({percent} * greatest(n_a, n_b) / 100) + {AGREE})"


def _agreeing(pairs: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose first n-grams, ``grams`` in ``lists``, agree as similar sets must."""
    pairs = pairs.join(lists.select(F.col("owner").alias("b"), F.col("grams").alias("grams_b")), "b")
    pairs = pairs.join(lists.select(F.col("owner").alias("a"), F.col("grams").alias("grams_a")), "a")
    agree = F.expr(f"size(array_intersect(grams_a, grams_b)) >= {_needed(percent)}")
    return pairs.where(agree).select("a", "b", "n_a", "n_b")


def _in_several_groups(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of n-grams that classes of different groups hold, with each class's group."""
    placed = shared.join(groups, shared["owner"] == groups["node"], "left").select(
        "hash", "owner", "held", "n", F.coalesce("component", "owner").alias("component")
    )
    mixed = placed.groupBy("hash").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("often"))
    mixed = mixed.where("x < y")
    return placed.join(mixed.select("hash", "often"), "hash")


def _pairs_between_groups(placed: DataFrame, percent: int) -> DataFrame:
    """Every pair of classes from different groups that can still be similar enough.

    With both lists of first n-grams in one order, the first one that a pair shares
    has ``_needed`` - 1 others behind it in each list, so pairs only have to meet on
    the n-grams before that.  Then whole lists are compared.
    """
    lists = placed.groupBy("owner", "n", "component").agg(F.sort_array(F.collect_set(F.struct("often", "hash"))).alias("grams"))
    lists = lists.withColumn("grams", F.col("grams.hash"))  # rarest first
    lists = stage(lists, "ngram-lists")
    grams = lists.select("owner", "n", "component", F.size("grams").alias("held"), F.posexplode("grams").alias("before", "hash"))
    one = grams.select("hash", *[F.col(c).alias(f"{c}_a") for c in ("owner", "n", "held", "before", "component")])
    two = grams.select("hash", *[F.col(c).alias(f"{c}_b") for c in ("owner", "n", "held", "before", "component")])
    met = one.join(two, "hash").where(
        f"component_a < component_b and least(held_a - before_a, held_b - before_b) >= {_needed(percent)}"
        f" and 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    )
    pairs = met.select(F.col("owner_a").alias("a"), F.col("owner_b").alias("b"), "n_a", "n_b").distinct()
    return _agreeing(pairs, lists, percent)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(documents(spark, tables_dir))
