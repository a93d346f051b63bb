"""Score document quality by quadratic discriminant analysis.

Each class is a normal distribution over transformed document measures.  Means
and covariances are Spark aggregates over all labelled documents; the scores
come from two Mahalanobis distances per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.document_stats import document_counts, held_out, labelled, measures
from spendlens.llm.tables import LABELS, documents, map_batches, stage
from spendlens.sources.tables import read_table


@dataclass
class ClassShape:
    """One class: its centre, the inverse of its covariance's Cholesky factor and its constant term."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: float

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.constant - 0.5 * (((rows - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


def fit_classes(known: DataFrame, names: list[str], shrink: float) -> list[ClassShape] | None:
    """The shapes of class 0 and class 1, or None if one has no documents.

    Each covariance is drawn towards that of both classes together by ``shrink``,
    and a small part of each variance is added, so it can always be inverted.
    """
    pairs = [(a, b) for k, a in enumerate(names) for b in names[k:]]
    moments = [F.avg(a).alias(a) for a in names] + [F.covar_pop(a, b).alias(f"{a}*{b}") for a, b in pairs]
    found = {int(r["label"]): r for r in known.groupBy("label").agg(F.count("*").alias("n"), *moments).collect()}
    if not {0, 1} <= set(found):
        return None
    covariance = {}
    for label in (0, 1):
        full = np.zeros((len(names), len(names)))
        for a, b in pairs:
            i, j = names.index(a), names.index(b)
            full[i, j] = full[j, i] = found[label][f"{a}*{b}"]
        covariance[label] = full
    count = {label: found[label]["n"] for label in (0, 1)}
    total = count[0] + count[1]
    pooled = sum(count[label] * covariance[label] for label in (0, 1)) / total
    floor = np.diag(0.01 * np.diag(pooled) + 1e-4)
    out = []
    for label in (0, 1):
        factor = np.linalg.cholesky((1 - shrink) * covariance[label] + shrink * pooled + floor)
        constant = np.log(count[label] / total) - np.log(np.diag(factor)).sum()
        out.append(ClassShape(np.array([found[label][a] for a in names]), np.linalg.inv(factor), float(constant)))
    return out


def score_quality(docs: DataFrame, labels: DataFrame, shrink: float = 0.1, threshold: float = 0.3) -> DataFrame:
    """Rows (doc_id, held_out, score, predicted), one per input row.

    ``score`` is the probability of good quality; null and empty texts are scored
    as texts without words.  A fixed fifth of the documents (``held_out``) is
    never learned from.  If a class has no labelled document, every score is 0.5.
    """
    names = list(measures())
    counts = stage(document_counts(docs), "document-counts")
    described = [c.alias(n) for n, c in measures().items()]
    shapes = fit_classes(labelled(counts, labels, "quality").select("label", *described), names, shrink)

    def score(batch: pa.RecordBatch) -> Iterator[dict]:
        chance = np.full(len(batch), 0.5)
        if shapes:
            rows = np.column_stack([batch[name].to_numpy() for name in names])
            bad, good = (shape.log_density(rows) for shape in shapes)
            chance = 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))
        yield {
            "doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": chance,
            "predicted": (chance >= threshold).astype(np.int32),
        }

    rows = counts.select("doc_id", held_out().alias("held_out"), *described)
    return map_batches(rows, score, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(documents(spark, tables_dir), read_table(spark, tables_dir, LABELS))
