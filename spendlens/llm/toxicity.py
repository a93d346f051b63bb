"""Score how toxic a document is, with a sparse linear model over word n-grams.

The model is logistic regression fitted by FTRL-proximal: each feature has its
own learning rate, and weights without enough evidence stay exactly zero, so the
model that tasks need is small.  A bounded sample is fitted in shards side by side
and the weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import text_arrays as ta
from spendlens.llm.document_stats import held_out, labelled
from spendlens.llm.tables import LABELS, documents, map_batches, stage
from spendlens.sources.tables import read_table

#: Features are hashed to so many slots; slot 0 is the constant term.
SLOTS = 1 << 20
#: At most so many labelled documents teach the model, about so many in each shard.
SAMPLE, SHARD = 20_000, 5_000

_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*b"abcdefghijklmnopqrstuvwxyz0123456789'", *range(0x80, 0x100)]] = True


def features(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct slots of each text's words, word pairs and pairs with one word between.

    Returns the slots and ``len(block) + 1`` offsets.  Case and punctuation are ignored.
    """
    lowered = ta.Block(block.first, ta.LOWER[block.data], block.offsets)
    found = ta.spans(lowered, _IS_LETTER[lowered.data])
    hashed, texts = ta.hashes(lowered.data, found), found.texts()
    parts = [(hashed, texts)]
    for gap in (1, 2):
        same = texts[gap:] == texts[:-gap]
        pair = ta.mix(hashed[:-gap] * np.uint64(2 * gap + 1) + hashed[gap:])
        parts.append((pair[same], texts[:-gap][same]))
    hashed, texts = map(np.concatenate, zip(*parts))
    slots = np.concatenate([(hashed % np.uint64(SLOTS - 1)).astype(np.int64) + 1, np.zeros(len(block), np.int64)])
    texts = np.concatenate([texts, np.arange(len(block))])
    both = np.unique(texts * SLOTS + slots)
    return both % SLOTS, np.searchsorted(both, np.arange(len(block) + 1) * SLOTS)


def fit_ftrl(
    slots: np.ndarray, offsets: np.ndarray, label: np.ndarray, passes: int = 10, rate: float = 5.0,
    l1: float = 12.0, emphasis: float = 4.0,
) -> np.ndarray:
    """Weights for all slots, from documents taken one by one.

    Errors on documents of label 1, the rarer one, count ``emphasis`` times.
    """
    pull, squares = np.zeros(SLOTS), np.zeros(SLOTS)
    least = np.full(SLOTS, l1)
    least[0] = 0

    def weights(z: np.ndarray, n: np.ndarray, least: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - least, 0) * rate / (1 + np.sqrt(n))

    for _ in range(passes):
        for a, b, wanted in zip(offsets[:-1], offsets[1:], label):
            own = slots[a:b]
            z, n = pull[own], squares[own]
            weight = weights(z, n, least[own])
            error = 1 / (1 + np.exp(-np.clip(weight.sum(), -50, 50))) - wanted
            error *= emphasis if wanted else 1
            change = (np.sqrt(n + error**2) - np.sqrt(n)) / rate
            pull[own] = z + error - change * weight
            squares[own] = n + error**2
    return weights(pull, squares, least)


def training_texts(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Up to ``sample`` labelled texts to learn from; of rows that share a ``doc_id``, the first text in order."""
    known = labelled(docs.select("doc_id"), labels, "toxic").dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select(F.col("doc_id").alias("of"), "label")
    texts = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("of"))
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Slots with a weight, in order, and their weights."""
    texts = stage(training_texts(docs, labels, sample), "toxicity-texts")
    shards = max(1, round(texts.count() / SHARD))
    shard = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shards)).alias("shard")

    def fit(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("doc_id")
        parts = [features(block) for block in ta.blocks(table["text"])]
        length = np.concatenate([np.diff(offsets) for _, offsets in parts])
        offsets = np.concatenate([[0], np.cumsum(length)])
        weight = fit_ftrl(np.concatenate([slots for slots, _ in parts]), offsets, table["label"].to_numpy())
        slots = np.flatnonzero(weight)
        return pa.table({"slot": slots, "weight": weight[slots]})

    fitted = texts.select(shard, "doc_id", "text", "label").groupBy("shard").applyInArrow(fit, "slot long, weight double")
    summed = fitted.groupBy("slot").agg(F.sum("weight").alias("weight")).orderBy("slot").toArrow()
    return summed["slot"].to_numpy(), summed["weight"].to_numpy() / shards


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Rows (doc_id, held_out, score, predicted), one per input row.

    ``score`` is the probability that a document is toxic; null and empty texts
    get the model's constant term.  A fixed fifth of the documents (``held_out``)
    is never learned from.  Without labels every score is 0.5.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    slots, weight = fit_toxicity(docs, labels, sample)

    def score(batch: pa.RecordBatch) -> Iterator[dict]:
        known = np.zeros(SLOTS)
        known[slots] = weight
        for block in ta.blocks(batch["text"]):
            own, offsets = features(block)
            total = np.add.reduceat(known[own], offsets[:-1])
            chance = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
            yield {
                "doc_id": batch["doc_id"].slice(block.first, len(block)),
                "held_out": batch["held_out"].slice(block.first, len(block)),
                "score": chance,
                "predicted": (chance >= 0.5).astype(np.int32),
            }

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return map_batches(rows, score, "doc_id long, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return score_toxicity(documents(spark, tables_dir), read_table(spark, tables_dir, LABELS))
