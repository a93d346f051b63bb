import random
from collections import Counter

import numpy as np

from spendlens.llm.boosted_trees import fit_trees
from spendlens.llm.quality_classifier import score_quality
from spendlens.llm.quality_rules import judge_quality
from spendlens.llm.toxicity import score_toxicity, training_texts

DOCS = "doc_id long, text string, score string, label int"
LABELS = "doc_id long, quality int, toxic int"


def made_up_corpus(n=600):
    rng = random.Random(6)
    docs, labels = [], []
    for k in range(n):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.randrange(25, 90))]
        bad, toxic = k % 4 == 0, k % 5 == 1
        if toxic:
            words[3:3] = ["nasty,", "AWFUL"]
        docs.append((k, " ".join(w + "###" * bad for w in words), None, None))
        labels.append((k, int(not bad), int(toxic)))
    odd = [(None, None, "", 1), (5000, "", None, None), (5000, "", None, None), (5001, "x" * 100_000, "", 0)]
    return docs + odd, labels + [(None, 1, 1), (9999, 1, None)]


def test_counts_and_rules(spark):
    line = "a b c d e f g h"
    text = f"{line}\n\n é# |\n{line}\n x {line} " + " ".join(f"u{k}" for k in range(80))
    docs = [(1, text, "", 1), (2, "too short", "", 1), (3, " ".join([line] * 5), "", 1), (4, None, None, None)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], LABELS)).collect()}
    counts = Counter({r.doc_id: (r.n_words, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got.values()})
    assert counts == {1: (107, 2, 1, 24), 2: (2, 0, 0, 0), 3: (40, 0, 0, 40), 4: (0, 0, 0, 0)}
    assert got[1].word_chars == len("".join(text.split()))
    assert {k: (r.base_failed, r.kept) for k, r in got.items()} == {
        1: (False, True), 2: (True, False), 3: (True, False), 4: (True, False),
    }


def test_models_on_documents_they_have_not_seen(spark):
    docs, labels = made_up_corpus()
    truth = {k: (q, t) for k, q, t in labels if k is not None}
    docs, labels = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)
    kept = [(r.kept, truth[r.doc_id][0]) for r in judge_quality(docs, labels).collect() if r.doc_id in truth]
    assert np.mean([a == bool(b) for a, b in kept]) > 0.98
    for score, column in ((score_quality, 0), (score_toxicity, 1)):
        rows = score(docs, labels).collect()
        assert len(rows) == 604 and all(0 <= r.score <= 1 for r in rows)
        seen = [r.predicted == truth[r.doc_id][column] for r in rows if r.held_out and r.doc_id in truth]
        assert len(seen) > 80 and np.mean(seen) > 0.97
        assert score(docs.limit(0), labels).collect() == []
        assert {r.score for r in score(docs, labels.limit(0)).collect()} == {0.5}


def test_trees_keep_their_direction():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(3000, 2))
    label = (rows[:, 0] + np.sin(3 * rows[:, 1]) + rng.normal(size=3000) > 0).astype(float)
    trees = fit_trees(rows, label, np.array([1, 0]))
    assert np.mean((trees.score(rows) > 0.5) == label) > 0.75
    grid = np.linspace(-4, 4, 200)
    for other in (-1.0, 0.0, 1.0):
        assert (np.diff(trees.score(np.column_stack([grid, np.full(200, other)]))) >= -1e-12).all()


def test_an_id_is_learned_from_once(spark):
    docs = spark.createDataFrame([(7, f"same id {k}", None, None) for k in range(300)] + [(41, "other", None, None)], DOCS)
    labels = spark.createDataFrame([(7, 1, 1), (7, 1, 1), (41, 1, 0)], LABELS)
    assert Counter(r.doc_id for r in training_texts(docs, labels).collect()) == {7: 1, 41: 1}
