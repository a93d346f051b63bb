"""Jobs of the text categorizer: features, training, scoring, persistence and
evaluation of stored predictions, plus the strict loader of cleaned files."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.text import normalize_description, strip_ws
from spendlens.operators import categorizer as cz
from spendlens.operators import statements, text_features as tf
from spendlens.operators.clean_load import new_ledger_rows, strict_load, upload_records
from spendlens.operators.ingest import LEDGER_COLUMNS
from spendlens.operators.merge import register_users
from spendlens.sources.ledger_store import write_ledger
from spendlens.sources.model_registry import TrainedModel, register_models
from spendlens.sources.snapshots import write_snapshot
from spendlens.sources.statement_files import read_clean_files
from spendlens.sources.tables import (
    BANK_USERS, CLEAN_ROWS, LEDGER_ROWS, STATEMENT_ROWS, UPLOAD_LOG, read_table,
)
from spendlens.sources.workspace import new_run_dir, reuse

CLEAN_KEY = ["filename", "line_no"]
# Users also give categories of their own, a few rows each.  Above this weight, which none of
# the usual categories reaches, their rows would decide what common merchants are taken for.
MAX_GIVEN_WEIGHT = 3.0


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned statement rows, one per (filename, line_no)."""
    return read_table(spark, tables_dir, CLEAN_ROWS).dropDuplicates(CLEAN_KEY)


_CLEAN_SQL = """
WITH c AS (SELECT DISTINCT ON (filename, line_no) * FROM clean_rows),
d AS (SELECT filename, line_no, category,
        regexp_extract_all(lower(coalesce(clean_description, '')), '[\\p{L}\\p{Nd}_]{2,}') AS tok FROM c),
t AS (SELECT filename, line_no, category,
        list_concat(tok, list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1])) AS terms FROM d)
"""


def text_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tf.text_ngrams(clean_rows(spark, tables_dir), CLEAN_KEY)


TEXT_NGRAMS_SQL = _CLEAN_SQL + "SELECT filename, line_no, terms FROM t"

_VOCAB_SQL = _CLEAN_SQL + """
, e AS (SELECT filename, line_no, unnest(terms) AS term FROM t),
tc AS (SELECT filename, line_no, term, count(*) AS tf FROM e GROUP BY ALL),
n AS (SELECT count(*) AS n FROM c),
s AS (SELECT term, count(*) AS df, sum(tf) AS total_count FROM tc GROUP BY term),
k AS (SELECT s.* FROM s, n WHERE df >= 3 AND df <= 0.9 * n.n ORDER BY total_count DESC, term LIMIT 30000),
v AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS index, df,
        CAST(total_count AS BIGINT) AS total_count, ln((1.0 + n.n) / (1.0 + df)) + 1 AS idf FROM k, n)
"""


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tf.fit_vocabulary(clean_rows(spark, tables_dir), CLEAN_KEY)


FIT_VOCABULARY_SQL = _VOCAB_SQL + "SELECT * FROM v"


def tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = clean_rows(spark, tables_dir)
    vocab = tf.fit_vocabulary(rows, CLEAN_KEY)
    return tf.tfidf_weights(rows, vocab, CLEAN_KEY).select(*CLEAN_KEY, "term", "weight")


TFIDF_FEATURES_SQL = _VOCAB_SQL + """
, r AS (SELECT tc.filename, tc.line_no, tc.term, (1 + ln(tc.tf)) * v.idf AS raw FROM tc JOIN v USING (term))
SELECT filename, line_no, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY filename, line_no)) AS weight FROM r
"""


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cz.balanced_class_weights(clean_rows(spark, tables_dir), "category")


BALANCED_CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT DISTINCT ON (filename, line_no) * FROM clean_rows),
n AS (SELECT category, count(*) AS n FROM c GROUP BY category)
SELECT category, n, CAST(sum(n) OVER () AS DOUBLE) / (count(*) OVER () * n) AS weight FROM n
"""


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = cz.stratified_split(clean_rows(spark, tables_dir), "category", CLEAN_KEY, test=0.2, seed=42)
    return s.select(*CLEAN_KEY, "category", "is_test")


def _train_and_evaluate(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    rows = clean_rows(spark, tables_dir)
    split = cz.stratified_split(rows, "category", CLEAN_KEY, test=0.2, seed=42).cache()
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    model = cz.fit_categorizer(train, CLEAN_KEY, kind=kind)
    cz.save_categorizer(model, new_run_dir(spark, f"categorizer_{kind}"))
    pred = cz.predict_categories(model, test)
    metrics = cz.classifier_metrics(pred, kind, with_log_loss=True)
    counts = split.agg(F.count_if(~F.col("is_test")).alias("n_train"), F.count_if("is_test").alias("n_test"))
    out = metrics.withColumn("_k", F.lit(1)).join(counts.withColumn("_k", F.lit(1)), "_k")
    return out.select("model", "n_train", "n_test", "accuracy", "macro_f1", "log_loss")


def train_logistic_categorizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split 80/20 per category, fit the vocabulary and a balanced logistic regression on
    the training part, save both together and report hold-out metrics."""
    return _train_and_evaluate(spark, tables_dir, "logistic")


def train_forest_categorizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same split and features with a 300-tree random forest."""
    return _train_and_evaluate(spark, tables_dir, "forest")


def retrain_categorizer(spark: SparkSession, tables_dir: str, registry: str | None = None) -> DataFrame:
    """Train the categorizer again with the categories that users gave, and activate the better one.

    Ledger rows without a predicted category carry one that a user gave.  A fifth of
    them is held out; ``current`` learns from the cleaned statements alone, ``candidate``
    from the other ledger rows too.  The candidate becomes active if its macro F1 on the
    held-out rows is higher.  Both are recorded in ``registry`` (default: a new one in the
    scratch folder) and the active one is saved there, where the ingest finds it.
    """
    registry = registry or new_run_dir(spark, "models")
    text = F.coalesce("clean_description", F.lit("")).alias("clean_description")
    cleaned = clean_rows(spark, tables_dir).select(F.concat_ws("/", *CLEAN_KEY).alias("row"), text, "category")
    given = read_table(spark, tables_dir, LEDGER_ROWS).where("predicted_category is null").select(
        F.col("id").cast("string").alias("row"), text, "category")
    split = reuse(cz.stratified_split(given, "category", ["row"], test=0.2, seed=42))
    held_out = split.where("is_test")
    extra = split.where("not is_test").select(F.concat(F.lit("ledger/"), "row").alias("row"), "clean_description", "category")
    results = []
    for name, rows in (("current", cleaned), ("candidate", cleaned.unionByName(extra))):
        model = cz.fit_categorizer(rows, ["row"], max_weight=MAX_GIVEN_WEIGHT)
        scores = cz.classifier_metrics(cz.predict_categories(model, held_out), name).first()
        results.append((name, rows.count(), scores, model))
    split.unpersist()
    (_, _, now, _), (_, _, new, _) = results
    best = "candidate" if new.macro_f1 > now.macro_f1 else "current"
    served = cz.save_categorizer(next(m for name, _, _, m in results if name == best), f"{registry}/saved/{uuid.uuid4().hex}")
    register_models(spark, registry, [
        TrainedModel(name, "logistic regression", scores.accuracy, scores.macro_f1, n, served if name == best else None,
                     name == best)
        for name, n, scores, _ in results
    ], dt.datetime.now())
    return spark.createDataFrame(
        [(name, n, scores.n, scores.accuracy, scores.macro_f1, name == best) for name, n, scores, _ in results],
        "model string, n_train bigint, n_test bigint, accuracy double, macro_f1 double, is_active boolean")


def predict_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on all cleaned rows and score every ledger description."""
    model = cz.fit_categorizer(clean_rows(spark, tables_dir), CLEAN_KEY, kind="logistic")
    ledger = read_table(spark, tables_dir, LEDGER_ROWS).select("id", "clean_description")
    pred = cz.predict_categories(model, ledger)
    return pred.select("id", "predicted_category", "confidence", "probabilities")


def categorize_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict categories for every line of files that miss any category; other files keep
    their own.  Records per upload that categorization completed."""
    model = cz.fit_categorizer(clean_rows(spark, tables_dir), CLEAN_KEY, kind="logistic")
    lines = statements.statement_lines(read_table(spark, tables_dir, STATEMENT_ROWS))
    given = strip_ws(F.col("category"))
    needs = lines.groupBy(*statements.FILE_KEY).agg(
        F.bool_or(F.coalesce(given == "", F.lit(True))).alias("needs_model"))
    tagged = lines.join(needs, list(statements.FILE_KEY))
    to_score = tagged.where("needs_model").withColumn(
        "clean_description", normalize_description(F.col("description")))
    key = list(statements.LINE_KEY)
    scored = cz.predict_categories(model, to_score.select(*key, "clean_description", "category"))
    predicted = scored.select(
        *key,
        F.coalesce(F.when(given != "", given), F.col("predicted_category")).alias("category"),
        "predicted_category", F.col("confidence").alias("prediction_confidence"),
        F.lit(True).alias("predicted"))
    kept = tagged.where(~F.col("needs_model")).select(
        *key, given.alias("category"), F.lit(None).cast("string").alias("predicted_category"),
        F.lit(None).cast("double").alias("prediction_confidence"), F.lit(False).alias("predicted"))
    out = write_snapshot(predicted.unionByName(kept), new_run_dir(spark, "categorized_lines"))
    stages = out.groupBy(*statements.FILE_KEY).agg(F.lit(True).alias("categorization_completed")).withColumn(
        "upload_id", statements.upload_id(F.col("user_id"), F.col("filename")))
    write_snapshot(stages, new_run_dir(spark, "upload_stages"))
    return out


def save_categorizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the trained categorizer, reload it and compare both models' predictions on
    every cleaned row.  Loading from a location without a model must fail."""
    rows = clean_rows(spark, tables_dir)
    model = cz.fit_categorizer(rows, CLEAN_KEY, kind="logistic")
    path = cz.save_categorizer(model, new_run_dir(spark, "categorizer"))
    try:
        cz.load_categorizer(spark, new_run_dir(spark, "categorizer_missing"))
    except FileNotFoundError:
        pass
    else:
        raise AssertionError("loading a missing categorizer did not fail")
    again = cz.load_categorizer(spark, path)
    before = cz.predict_categories(model, rows).select(*CLEAN_KEY, F.col("predicted_category").alias("before"))
    after = cz.predict_categories(again, rows).select(*CLEAN_KEY, F.col("predicted_category").alias("after"))
    j = before.join(after, CLEAN_KEY)
    return j.select(*CLEAN_KEY, "before", "after", (F.col("before") == F.col("after")).alias("same"))


def model_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the served categorizer on the 80% split, save it and describe what was saved."""
    rows = clean_rows(spark, tables_dir)
    train = cz.stratified_split(rows, "category", CLEAN_KEY, test=0.2, seed=42).where(~F.col("is_test"))
    model = cz.fit_categorizer(train, CLEAN_KEY, kind="logistic")
    path = cz.save_categorizer(model, new_run_dir(spark, "categorizer"))
    size = cz.stored_size(spark, path)
    return spark.createDataFrame(
        [("logistic_regression", "tfidf_unigram_bigram", model.labels, tf.MAX_FEATURES, model.vocabulary_size,
          path, size)],
        "model_type string, vectorizer string, classes array<string>, max_features int, vocabulary_size int, "
        "path string, size_bytes bigint")


def _stored_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEDGER_ROWS).where(F.col("predicted_category").isNotNull())


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cz.confusion_matrix(_stored_predictions(spark, tables_dir))


_STORED_SQL = """
WITH p AS (SELECT category AS actual, predicted_category AS predicted FROM ledger_rows WHERE predicted_category IS NOT NULL),
l AS (SELECT actual AS label FROM p UNION SELECT predicted FROM p),
s AS (SELECT l.label,
        (SELECT count(*) FROM p WHERE p.actual = l.label AND p.predicted = l.label) AS tp,
        (SELECT count(*) FROM p WHERE p.predicted = l.label) AS n_pred,
        (SELECT count(*) FROM p WHERE p.actual = l.label) AS support FROM l),
f AS (SELECT *, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0.0 END AS precision,
        CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall FROM s),
g AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM f)
"""

CONFUSION_MATRIX_SQL = _STORED_SQL + """
SELECT a.label AS actual, b.label AS predicted,
  (SELECT count(*) FROM p WHERE p.actual = a.label AND p.predicted = b.label) AS count
FROM l a, l b
"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cz.classification_report(_stored_predictions(spark, tables_dir))


CLASSIFICATION_REPORT_SQL = _STORED_SQL + """
SELECT label, precision, recall, f1, support FROM g
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM g
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM g
"""


def classifier_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cz.classifier_metrics(_stored_predictions(spark, tables_dir), "stored")


CLASSIFIER_METRICS_SQL = _STORED_SQL + """
SELECT 'stored' AS model, CAST(sum(support) AS BIGINT) AS n, sum(tp) / sum(support) AS accuracy, avg(f1) AS macro_f1 FROM g
"""


def load_clean_statements(spark: SparkSession, tables_dir: str, user_id: str = "demo_user") -> DataFrame:
    """Strictly load the cleaned rows into the ledger for ``user_id`` (see :func:`load_clean_files`)."""
    return load_clean_files(spark, clean_rows(spark, tables_dir), user_id, tables_dir, new_run_dir(spark, "clean_load"))


def load_clean_csv(spark: SparkSession, path: str, user_id: str, tables_dir: str) -> DataFrame:
    """The same from cleaned CSV files under ``path``, such as one user's folder of cleaned files."""
    return load_clean_files(spark, read_clean_files(spark, path), user_id, tables_dir, new_run_dir(spark, "clean_load"))


def load_clean_files(spark: SparkSession, rows: DataFrame, user_id: str, tables_dir: str, out_dir: str) -> DataFrame:
    """Load every file whose values all parse and return its rows.

    Written under ``out_dir``: the ledger with these rows added; the upload log with a
    record per file, failed ones with the reason; and the user table with the user
    registered.  Loading a file again adds nothing to the ledger and replaces its record.
    """
    loaded, files = strict_load(rows, user_id)
    loaded = write_snapshot(loaded, f"{out_dir}/loaded_rows")
    ledger = read_table(spark, tables_dir, LEDGER_ROWS)
    write_ledger(ledger.select(*LEDGER_COLUMNS).unionByName(new_ledger_rows(loaded, ledger)), f"{out_dir}/{LEDGER_ROWS}")
    uploads = read_table(spark, tables_dir, UPLOAD_LOG)
    records = upload_records(files, user_id, uploads)
    others = uploads.join(records.select("upload_id"), "upload_id", "left_anti").select(*records.columns)
    write_snapshot(others.unionByName(records), f"{out_dir}/{UPLOAD_LOG}")
    users = register_users(read_table(spark, tables_dir, BANK_USERS), loaded.select("user_id"))
    write_snapshot(users.drop("is_new"), f"{out_dir}/{BANK_USERS}")
    return loaded


LOAD_CLEAN_STATEMENTS_SQL = """
WITH c AS (SELECT DISTINCT ON (filename, line_no) * FROM clean_rows),
j AS (SELECT *,
  coalesce(try_strptime(transaction_date, '%Y-%m-%d') IS NOT NULL
   AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
   AND regexp_full_match(trim(amount), '[+-]?[0-9]+(\\.[0-9]+)?')
   AND lower(trim(is_credit)) IN ('true', 'false') AND lower(trim(is_weekend)) IN ('true', 'false')
   AND lower(trim(is_night)) IN ('true', 'false') AND lower(trim(is_amount_anomaly)) IN ('true', 'false')
   AND lower(trim(is_frequency_anomaly)) IN ('true', 'false') AND lower(trim(is_merchant_anomaly)) IN ('true', 'false')
   AND TRY_CAST(trim(hour_of_day) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(day_of_week) AS INTEGER) IS NOT NULL, false) AS ok
  FROM c),
f AS (SELECT filename FROM j GROUP BY filename HAVING bool_and(ok))
SELECT 'demo_user' AS user_id, filename, line_no, transaction_id, strptime(transaction_date, '%Y-%m-%d') AS transaction_date,
  strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp",
  CAST(round(CAST(trim(amount) AS DECIMAL(38,16)), 2) AS DECIMAL(18,2)) AS amount, coalesce(currency, 'EUR') AS currency,
  payment_method, lower(trim(is_credit)) = 'true' AS is_credit, merchant, coalesce(clean_description, merchant) AS clean_description,
  category, CAST(trim(hour_of_day) AS INTEGER) AS hour_of_day, CAST(trim(day_of_week) AS INTEGER) AS day_of_week,
  lower(trim(is_weekend)) = 'true' AS is_weekend, lower(trim(is_night)) = 'true' AS is_night,
  lower(trim(is_amount_anomaly)) = 'true' AS is_amount_anomaly, lower(trim(is_frequency_anomaly)) = 'true' AS is_frequency_anomaly,
  lower(trim(is_merchant_anomaly)) = 'true' AS is_merchant_anomaly, CAST(NULL AS DOUBLE) AS anomaly_score
FROM j WHERE filename IN (SELECT filename FROM f)
"""
