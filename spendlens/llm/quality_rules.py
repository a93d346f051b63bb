"""Decide which documents are good enough to train on.

Two plain rules reject what is too short or mostly repeats itself.  All other
documents are judged by boosted trees over document measures, learned from
documents that people have labelled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.boosted_trees import Trees, fit_trees
from spendlens.llm.document_stats import document_counts, labelled, measures
from spendlens.llm.tables import LABELS, documents, map_batches, stage
from spendlens.sources.tables import read_table

#: More of these never makes a document better.
WORSE = ("symbols", "dup_lines", "repeats", "upper", "exclaim", "bars")
#: At most so many labelled documents teach the trees.
SAMPLE = 20_000

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_quality(counts: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Learn from up to ``sample`` labelled documents, chosen by a hash of their number."""
    known = labelled(counts, labels, "quality").select("doc_id", "label", *[c.alias(n) for n, c in measures().items()])
    rows = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).toPandas()
    direction = np.array([-(name in WORSE) for name in measures()])
    if not len(rows):
        return Trees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    return fit_trees(rows[list(measures())].to_numpy(float), rows["label"].to_numpy(float), direction)


def judge_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Rows (doc_id, counts, base_failed, kept, score), one per input row.

    ``base_failed``: fewer than 20 words, or over 30% of the words lie in runs of
    eight that the text repeats; this holds for null and empty texts.  ``kept``
    is false for these, else true when the score is at least 0.5.  Without any
    labels every score is 0.5, so only the plain rules reject.
    """
    counts = stage(document_counts(docs), "document-counts")
    trees = fit_quality(counts, labels, sample)
    names = list(measures())

    def judge(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = np.column_stack([batch[name].to_numpy() for name in names])
        failed = batch["base_failed"].to_numpy(zero_copy_only=False)
        score = trees.score(rows)
        yield {name: batch[name] for name in ("doc_id", *BASE, "base_failed")} | {
            "kept": ~failed & (score >= 0.5), "score": score,
        }

    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words").alias("base_failed")
    described = counts.select("doc_id", *BASE, failed, *[c.alias(n) for n, c in measures().items()])
    columns = ", ".join(f"{name} long" for name in ("doc_id", *BASE))
    return map_batches(described, judge, f"{columns}, base_failed boolean, kept boolean, score double")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep."""
    return judge_quality(documents(spark, tables_dir), read_table(spark, tables_dir, LABELS))
