"""Text features, the stratified split, the classifiers and evaluation of stored predictions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from spendlens.plans import categorizer_jobs as C
from tests.oracle import assert_same_rows

CASES = [
    ("text_ngrams", C.TEXT_NGRAMS_SQL),
    ("fit_vocabulary", C.FIT_VOCABULARY_SQL),
    ("tfidf_features", C.TFIDF_FEATURES_SQL),
    ("balanced_class_weights", C.BALANCED_CLASS_WEIGHTS_SQL),
    ("confusion_matrix", C.CONFUSION_MATRIX_SQL),
    ("classification_report", C.CLASSIFICATION_REPORT_SQL),
    ("classifier_metrics", C.CLASSIFIER_METRICS_SQL),
    ("load_clean_statements", C.LOAD_CLEAN_STATEMENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck001, name, sql):
    df = getattr(C, name)(spark, sf001)
    assert assert_same_rows(df, duck001, sql) > 0


def test_logistic_beats_majority_and_meets_bar(spark, sf001):
    out = C.train_logistic_categorizer(spark, sf001).first()
    split = C.stratified_split(spark, sf001).where("is_test")
    top = split.groupBy("category").count().orderBy(F.desc("count")).first()["count"]
    assert out.accuracy >= 0.70 and out.accuracy > top / split.count()
    assert abs(out.n_test - 0.2 * (out.n_train + out.n_test)) <= 7
    assert out.log_loss > 0


def test_predictions_are_distributions_and_accurate(spark, sf001):
    pred = C.predict_categories(spark, sf001)
    led = C.read_table(spark, sf001, "ledger_rows").select("id", "category")
    rows = pred.join(led, "id").collect()
    assert len(rows) == led.count()
    labels = set(rows[0].probabilities)
    hits = n = 0
    for r in rows:
        assert math.isclose(sum(r.probabilities.values()), 1.0, abs_tol=1e-6)
        assert r.confidence == max(r.probabilities.values())
        if r.category in labels:
            n += 1
            hits += r.category == r.predicted_category
    assert hits >= 0.65 * n


def test_model_info(spark, sf001):
    r = C.model_info(spark, sf001).first()
    assert r.model_type == "logistic_regression" and r.max_features == 30000
    assert 0 < r.vocabulary_size <= 30000 and r.size_bytes > 0
    assert r.classes == sorted(r.classes)


def test_categorize_uploads_predicts_whole_files_missing_a_category(spark, sf001, duck001):
    out = {(r.user_id, r.filename, r.line_no): r for r in C.categorize_uploads(spark, sf001).collect()}
    raw = duck001.execute("""
        SELECT DISTINCT ON (user_id, filename, line_no) user_id, filename, line_no, category,
          bool_or(category IS NULL OR trim(category, ' ' || chr(9)) = '') OVER (PARTITION BY user_id, filename) AS needs
        FROM statement_rows""").fetchall()
    assert len(out) == len(raw)
    labels = set()
    for user, name, line, category, needs in raw:
        r = out[(user, name, line)]
        given = (category or "").strip()
        assert r.predicted == needs
        if needs:
            assert r.predicted_category is not None and 0 < r.prediction_confidence <= 1
            assert r.category == (given or r.predicted_category)
            labels.add(r.predicted_category)
        else:
            assert r.predicted_category is None and r.prediction_confidence is None and r.category == given
    assert labels and labels <= {"Bills", "Entertainment", "Food", "Healthcare", "Other", "Shopping", "Transport"}


def test_forest_beats_majority_class(spark, sf0001):
    out = C.train_forest_categorizer(spark, sf0001).first()
    split = C.stratified_split(spark, sf0001).where("is_test")
    top = split.groupBy("category").count().orderBy(F.desc("count")).first()["count"]
    assert out.model == "forest" and out.accuracy > top / split.count()
    assert out.n_test == split.count()
