"""Reports, anomaly rules and rankings over the stored ledger (``ledger_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import anomalies, comparisons, insights, ranking, reports
from spendlens.sources.tables import LEDGER_ROWS, read_table


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEDGER_ROWS)


def spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.spend_by_category(ledger(spark, tables_dir))


SPEND_BY_CATEGORY_SQL = """
WITH c AS (
  SELECT user_id, category, sum(amount) AS total, count(*) AS cnt
  FROM ledger_rows WHERE NOT coalesce(is_credit, false) GROUP BY user_id, category),
u AS (SELECT user_id, sum(total) AS ut FROM c GROUP BY user_id)
SELECT c.user_id, category, CAST(total AS DECIMAL(28,2)) AS total, cnt AS count,
       CAST(total AS DOUBLE) / cnt AS avg,
       CASE WHEN ut > 0 THEN 100.0 * CAST(total AS DOUBLE) / CAST(ut AS DOUBLE) ELSE 0.0 END AS pct_of_total
FROM c JOIN u USING (user_id)
"""


def spending_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.spending_summary(ledger(spark, tables_dir))


SPENDING_SUMMARY_SQL = """
SELECT user_id,
  CAST(coalesce(sum(amount) FILTER (WHERE coalesce(is_credit, false)), 0) AS DECIMAL(28,2)) AS total_income,
  CAST(coalesce(sum(amount) FILTER (WHERE NOT coalesce(is_credit, false)), 0) AS DECIMAL(28,2)) AS total_spending,
  CAST(coalesce(sum(amount) FILTER (WHERE coalesce(is_credit, false)), 0)
     - coalesce(sum(amount) FILTER (WHERE NOT coalesce(is_credit, false)), 0) AS DECIMAL(28,2)) AS net,
  count(*) AS num_transactions,
  CASE WHEN count(*) FILTER (WHERE NOT coalesce(is_credit, false)) > 0
       THEN CAST(CAST(coalesce(sum(amount) FILTER (WHERE NOT coalesce(is_credit, false)), 0) AS DECIMAL(28,2)) AS DOUBLE)
            / count(*) FILTER (WHERE NOT coalesce(is_credit, false))
       ELSE 0.0 END AS avg_transaction
FROM ledger_rows GROUP BY user_id
"""


def category_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_breakdown(ledger(spark, tables_dir))


CATEGORY_BREAKDOWN_SQL = """
WITH c AS (
  SELECT user_id, category, sum(amount) FILTER (WHERE NOT coalesce(is_credit, false)) AS total
  FROM ledger_rows GROUP BY user_id, category)
SELECT user_id,
  map_from_entries(coalesce(list(struct_pack(k := category, v := CAST(total AS DECIMAL(28,2))))
                            FILTER (WHERE total IS NOT NULL), [])) AS category_breakdown
FROM c GROUP BY user_id
"""


def ledger_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ledger_counts(ledger(spark, tables_dir))


LEDGER_COUNTS_SQL = """
SELECT user_id, count(*) AS transactions, count(*) FILTER (WHERE anomaly_score > 0) AS anomalous
FROM ledger_rows GROUP BY ROLLUP (user_id)
"""


def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.anomaly_summary(ledger(spark, tables_dir))


# Recomputed anomaly flags per ledger row, shared by the anomaly SQL below.
_FLAGS_SQL = """
WITH s AS (
  SELECT l.*, CAST(amount AS DOUBLE) AS amt,
    count(*) OVER (PARTITION BY user_id, upload_id, category) AS n_cat,
    avg(CAST(amount AS DOUBLE)) OVER (PARTITION BY user_id, upload_id, category) AS mean_cat,
    stddev_samp(CAST(amount AS DOUBLE)) OVER (PARTITION BY user_id, upload_id, category) AS sd_cat,
    count(*) OVER (PARTITION BY user_id, upload_id, merchant, CAST(transaction_date AS DATE)) AS burst,
    lag(merchant) OVER w AS p_merchant, lag(amount) OVER w AS p_amount,
    lag(transaction_date) OVER w AS p_date
  FROM ledger_rows l
  WINDOW w AS (PARTITION BY user_id, upload_id ORDER BY transaction_date, id)),
f AS (
  SELECT *,
    coalesce(n_cat >= 3 AND sd_cat > 0 AND abs(amt - mean_cat) / sd_cat > 3, false) AS a_flag,
    burst > 3 OR coalesce(p_merchant = merchant AND p_amount = amount
        AND epoch_us(transaction_date) - epoch_us(p_date) < 86400000000, false) AS f_flag,
    category IN ('Bills', 'Healthcare') AND coalesce(is_night, false) AS m_flag
  FROM s),
flags AS (
  SELECT *, 0.4 * CAST(a_flag AS DOUBLE) + 0.3 * CAST(f_flag AS DOUBLE) + 0.3 * CAST(m_flag AS DOUBLE) AS score
  FROM f)
"""

ANOMALY_SUMMARY_SQL = _FLAGS_SQL + """
SELECT user_id, count(*) AS total, count(*) FILTER (WHERE a_flag) AS amount_flags,
  count(*) FILTER (WHERE f_flag) AS frequency_flags, count(*) FILTER (WHERE m_flag) AS merchant_flags,
  count(*) FILTER (WHERE score > 0) AS anomalous,
  CAST(count(*) FILTER (WHERE score > 0) AS DOUBLE) / count(*) AS anomaly_rate
FROM flags GROUP BY user_id
"""


def detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.detect_anomalies(ledger(spark, tables_dir))


DETECT_ANOMALIES_SQL = _FLAGS_SQL + """
SELECT id, a_flag AS is_amount_anomaly, f_flag AS is_frequency_anomaly, m_flag AS is_merchant_anomaly,
  score AS anomaly_score FROM flags
"""


def flag_amount_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.flag_amount_zscore(ledger(spark, tables_dir))


FLAG_AMOUNT_ZSCORE_SQL = _FLAGS_SQL + """
SELECT id, CASE WHEN n_cat >= 3 AND sd_cat > 0 THEN (amt - mean_cat) / sd_cat END AS zscore,
  a_flag AS is_amount_anomaly FROM flags
"""


def flag_merchant_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.flag_merchant_bursts(ledger(spark, tables_dir))


FLAG_MERCHANT_BURSTS_SQL = _FLAGS_SQL + """
SELECT id, burst AS burst_size, burst > 3 AS is_burst FROM flags
"""


def flag_night_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.flag_night_categories(ledger(spark, tables_dir))


FLAG_NIGHT_CATEGORIES_SQL = """
SELECT id, category IN ('Bills', 'Healthcare') AND coalesce(is_night, false) AS is_merchant_anomaly
FROM ledger_rows
"""


def flag_duplicate_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.flag_duplicate_charges(ledger(spark, tables_dir))


FLAG_DUPLICATE_CHARGES_SQL = _FLAGS_SQL + """
SELECT id, coalesce(p_merchant = merchant AND p_amount = amount
        AND epoch_us(transaction_date) - epoch_us(p_date) < 86400000000, false) AS is_duplicate
FROM flags
"""


def flag_first_seen_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.flag_first_seen_merchants(ledger(spark, tables_dir))


FLAG_FIRST_SEEN_MERCHANTS_SQL = """
SELECT id, id = min(id) OVER (PARTITION BY user_id, upload_id, merchant) AS is_new_merchant
FROM ledger_rows
"""


def sigma_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.sigma_outliers(ledger(spark, tables_dir))


SIGMA_OUTLIERS_SQL = """
WITH t AS (
  SELECT user_id, CASE WHEN min(amount) = max(amount) THEN CAST(max(amount) AS DOUBLE)
    ELSE avg(CAST(amount AS DOUBLE)) + 3 * stddev_samp(CAST(amount AS DOUBLE)) END AS threshold
  FROM ledger_rows GROUP BY user_id),
a AS (
  SELECT l.user_id, l.transaction_id, l.amount,
    row_number() OVER (PARTITION BY l.user_id ORDER BY l.amount DESC, l.transaction_id) AS rn
  FROM ledger_rows l JOIN t USING (user_id) WHERE CAST(l.amount AS DOUBLE) > t.threshold)
SELECT t.user_id, t.threshold,
  (SELECT count(*) FROM a WHERE a.user_id = t.user_id) AS outlier_count,
  coalesce((SELECT list(transaction_id ORDER BY rn) FROM a WHERE a.user_id = t.user_id AND rn <= 3),
           CAST([] AS VARCHAR[])) AS top_ids
FROM t
"""


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_share(ledger(spark, tables_dir))


CATEGORY_SHARE_SQL = """
WITH c AS (
  SELECT user_id, CASE WHEN category = '' THEN 'Other' ELSE category END AS category, sum(amount) AS total
  FROM ledger_rows GROUP BY 1, 2)
SELECT user_id, category, CAST(total AS DECIMAL(28,2)) AS total,
  CASE WHEN sum(total) OVER (PARTITION BY user_id) <> 0
       THEN 100.0 * CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY user_id) AS DOUBLE)
       ELSE 0.0 END AS percent,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY total DESC, category) AS INTEGER) AS rank
FROM c
"""


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_totals(ledger(spark, tables_dir))


DAILY_TOTALS_SQL = """
WITH d AS (SELECT user_id, CAST("timestamp" AS DATE) AS day, sum(amount) AS total FROM ledger_rows GROUP BY 1, 2)
SELECT user_id, day, CAST(total AS DECIMAL(28,2)) AS total, count(*) OVER (PARTITION BY user_id) AS n_days,
  CAST(sum(total) OVER (PARTITION BY user_id) AS DECIMAL(28,2)) AS grand_total
FROM d
"""


def time_of_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.time_of_day_totals(ledger(spark, tables_dir))


TIME_OF_DAY_TOTALS_SQL = """
SELECT user_id,
  ['Night (00–06)', 'Morning (06–12)', 'Afternoon (12–18)', 'Evening (18–24)'][hour("timestamp") // 6 + 1] AS bucket,
  CAST(hour("timestamp") // 6 + 1 AS INTEGER) AS position, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM ledger_rows WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""


def ledger_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ledger_extent(ledger(spark, tables_dir))


LEDGER_EXTENT_SQL = """
SELECT user_id, list_sort(list(DISTINCT category)) AS categories, min("timestamp") AS first_ts,
  max("timestamp") AS last_ts, max(amount) AS max_amount
FROM ledger_rows GROUP BY user_id
"""


def transaction_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.transaction_points(ledger(spark, tables_dir), category="All")


TRANSACTION_POINTS_SQL = """
SELECT id, transaction_id, user_id, "timestamp", CAST("timestamp" AS DATE) AS day,
  ['Night (00–06)', 'Morning (06–12)', 'Afternoon (12–18)', 'Evening (18–24)'][hour("timestamp") // 6 + 1] AS time_bucket,
  amount, merchant, CASE WHEN category = '' THEN 'Other' ELSE category END AS category
FROM ledger_rows WHERE "timestamp" IS NOT NULL AND amount IS NOT NULL
"""


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.time_features(ledger(spark, tables_dir))


TIME_FEATURES_SQL = """
SELECT id, CAST(hour("timestamp") AS INTEGER) AS hour_of_day, CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
  isodow("timestamp") - 1 IN (5, 6) AS is_weekend, hour("timestamp") BETWEEN 0 AND 5 AS is_night
FROM ledger_rows
"""


def filter_transactions(spark: SparkSession, tables_dir: str, user_id: str = "usr_c162bad680",
                        category: str = "Food", is_anomaly: bool = True) -> DataFrame:
    tx = reports.filter_transactions(ledger(spark, tables_dir), user_id, category, is_anomaly)
    return tx.select("id", "transaction_id", "transaction_date", "amount", "merchant", "category", "anomaly_score")


FILTER_TRANSACTIONS_SQL = """
SELECT id, transaction_id, transaction_date, amount, merchant, category, anomaly_score
FROM ledger_rows WHERE user_id = 'usr_c162bad680' AND category = 'Food' AND anomaly_score > 0
"""


def recent_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.recent_transactions(ledger(spark, tables_dir), k=10)


RECENT_TRANSACTIONS_SQL = """
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY transaction_date DESC, transaction_id) AS INTEGER) AS rank,
    transaction_id, transaction_date, amount, merchant, category FROM ledger_rows) WHERE rank <= 10
"""


def rank_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_by_amount(ledger(spark, tables_dir), k=10)


RANK_BY_AMOUNT_SQL = """
SELECT * FROM (
  SELECT user_id, 'desc' AS direction,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY amount DESC, transaction_id) AS INTEGER) AS rank,
    transaction_id, amount, merchant FROM ledger_rows
  UNION ALL
  SELECT user_id, 'asc', CAST(row_number() OVER (PARTITION BY user_id ORDER BY amount, transaction_id) AS INTEGER),
    transaction_id, amount, merchant FROM ledger_rows) WHERE rank <= 10
"""


def page_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.page_transactions(ledger(spark, tables_dir), page=1, page_size=50)


PAGE_TRANSACTIONS_SQL = """
SELECT user_id, position, transaction_id, transaction_date, amount, merchant, category, total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY transaction_date DESC, transaction_id) AS INTEGER) AS position,
    count(*) OVER (PARTITION BY user_id) AS total FROM ledger_rows)
WHERE position BETWEEN 1 AND 50 AND transaction_id <> '' AND merchant <> '' AND category <> ''
"""


def top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_merchants(ledger(spark, tables_dir), k=10)


TOP_MERCHANTS_SQL = """
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY sum(amount) DESC, merchant, category) AS INTEGER) AS rank,
    merchant, category, CAST(sum(amount) AS DECIMAL(28,2)) AS total, count(*) AS count
  FROM ledger_rows WHERE NOT coalesce(is_credit, false) GROUP BY user_id, merchant, category) WHERE rank <= 10
"""


def approx_distinct_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_merchants(ledger(spark, tables_dir))


def approx_amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_amount_percentiles(ledger(spark, tables_dir))


def analytics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from spendlens.operators.dashboards import analytics_report as build
    return build(ledger(spark, tables_dir))


def dashboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from spendlens.operators.dashboards import dashboard_report as build
    return build(ledger(spark, tables_dir))


def insight_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.insight_top_categories(ledger(spark, tables_dir))


def insight_top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.insight_top_merchants(ledger(spark, tables_dir))


def insight_unusual_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.insight_unusual_amounts(ledger(spark, tables_dir))


def insight_repeated_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.insight_repeated_charges(ledger(spark, tables_dir))


def insight_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.insight_weekend(ledger(spark, tables_dir))


def insight_late_night(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.insight_late_night(ledger(spark, tables_dir))


def generate_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.generate_insights(ledger(spark, tables_dir))


# Merchant names title-cased: each letter run starts upper-case, the rest lower-case.
_TITLE_SQL = ("array_to_string(list_transform(regexp_extract_all({m}, '(\\pL+|\\PL+)'), "
              "lambda r: CASE WHEN regexp_matches(r, '^\\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')")

INSIGHT_TOP_CATEGORIES_SQL = """
WITH c AS (SELECT user_id, category, sum(amount) AS total, count(*) AS n FROM ledger_rows
           WHERE NOT coalesce(is_credit, false) GROUP BY ALL),
r AS (SELECT *, sum(total) OVER (PARTITION BY user_id) AS ut,
        row_number() OVER (PARTITION BY user_id ORDER BY total DESC, category) AS rk FROM c)
SELECT user_id, CAST(rk AS INTEGER) AS rank, 'spending_summary' AS type, category || ' Spending' AS title,
  'You spent €' || printf('%.2f', CAST(total AS DOUBLE)) || ' on ' || category || ' ('
    || printf('%.0f', CASE WHEN ut > 0 THEN 100.0 * CAST(total AS DOUBLE) / CAST(ut AS DOUBLE) ELSE 0.0 END)
    || '% of total spending) across ' || CAST(n AS VARCHAR) || ' transactions. Average: €'
    || printf('%.2f', CAST(total AS DOUBLE) / n) || ' per transaction.' AS description,
  category, CAST(NULL AS VARCHAR) AS merchant, CAST(total AS DOUBLE) AS amount, n AS count,
  CAST(NULL AS VARCHAR) AS severity, CAST(NULL AS VARCHAR) AS transaction_id
FROM r WHERE rk <= 3
"""

INSIGHT_TOP_MERCHANTS_SQL = f"""
WITH c AS (SELECT user_id, merchant, sum(amount) AS total, count(*) AS n FROM ledger_rows
           WHERE NOT coalesce(is_credit, false) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total DESC, merchant) AS rk,
        {_TITLE_SQL.format(m='merchant')} AS m FROM c)
SELECT user_id, CAST(rk AS INTEGER) AS rank, 'top_merchant' AS type, 'Top Merchant: ' || m AS title,
  'You spent €' || printf('%.2f', CAST(total AS DOUBLE)) || ' at ' || m || ' across ' || CAST(n AS VARCHAR)
    || ' visits. Average: €' || printf('%.2f', CAST(total AS DOUBLE) / n) || ' per visit.' AS description,
  CAST(NULL AS VARCHAR) AS category, merchant, CAST(total AS DOUBLE) AS amount, n AS count,
  CAST(NULL AS VARCHAR) AS severity, CAST(NULL AS VARCHAR) AS transaction_id
FROM r WHERE rk <= 3
"""

INSIGHT_UNUSUAL_AMOUNTS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS rk FROM ledger_rows
           WHERE is_amount_anomaly)
SELECT user_id, CAST(rk AS INTEGER) AS rank, 'anomaly_alert' AS type, 'Unusual Amount Detected' AS title,
  'Transaction of €' || printf('%.2f', CAST(amount AS DOUBLE)) || ' at ' || {_TITLE_SQL.format(m='merchant')}
    || ' is significantly higher than your typical ' || category || ' spending.' AS description,
  category, merchant, CAST(amount AS DOUBLE) AS amount, CAST(NULL AS BIGINT) AS count, 'high' AS severity, transaction_id
FROM r WHERE rk <= 3
"""

INSIGHT_REPEATED_CHARGES_SQL = f"""
WITH c AS (SELECT user_id, merchant, count(*) AS n FROM ledger_rows WHERE is_frequency_anomaly GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY merchant) AS rk FROM c)
SELECT user_id, CAST(rk AS INTEGER) AS rank, 'anomaly_alert' AS type, 'Repeated Charges Detected' AS title,
  'Multiple charges (' || CAST(n AS VARCHAR) || ') from ' || {_TITLE_SQL.format(m='merchant')}
    || ' detected. Please verify these are not duplicates.' AS description,
  CAST(NULL AS VARCHAR) AS category, merchant, CAST(NULL AS DOUBLE) AS amount, n AS count, 'medium' AS severity,
  CAST(NULL AS VARCHAR) AS transaction_id
FROM r WHERE rk <= 2
"""

INSIGHT_WEEKEND_SQL = """
WITH a AS (
  SELECT user_id,
    sum(amount) FILTER (WHERE is_weekend) AS we_sum, count(DISTINCT CAST(transaction_date AS DATE)) FILTER (WHERE is_weekend) AS we_days,
    sum(amount) FILTER (WHERE NOT is_weekend) AS wd_sum, count(DISTINCT CAST(transaction_date AS DATE)) FILTER (WHERE NOT is_weekend) AS wd_days
  FROM ledger_rows GROUP BY user_id),
b AS (SELECT user_id, CAST(we_sum AS DOUBLE) / we_days AS we, CAST(wd_sum AS DOUBLE) / wd_days AS wd FROM a
      WHERE we_days > 0 AND wd_days > 0)
SELECT user_id, 1 AS rank, 'trend' AS type, 'Weekend Spending Pattern' AS title,
  'You spend ' || printf('%.0f', (we / wd - 1) * 100) || '% more on weekends (€' || printf('%.2f', we)
    || '/day) compared to weekdays (€' || printf('%.2f', wd) || '/day).' AS description,
  CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS merchant, we AS amount, CAST(NULL AS BIGINT) AS count,
  CAST(NULL AS VARCHAR) AS severity, CAST(NULL AS VARCHAR) AS transaction_id
FROM b WHERE wd > 0 AND we > 1.2 * wd
"""

INSIGHT_LATE_NIGHT_SQL = """
WITH a AS (SELECT user_id, count(*) AS n, sum(amount) AS total FROM ledger_rows WHERE is_night GROUP BY user_id)
SELECT user_id, 1 AS rank, 'trend' AS type, 'Late-Night Transactions' AS title,
  'You made ' || CAST(n AS VARCHAR) || ' transactions late at night (12am-6am), totaling €' || printf('%.2f', CAST(total AS DOUBLE))
    || '. Consider reviewing these for accuracy.' AS description,
  CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS merchant, CAST(total AS DOUBLE) AS amount, n AS count,
  CAST(NULL AS VARCHAR) AS severity, CAST(NULL AS VARCHAR) AS transaction_id
FROM a WHERE n > 5
"""


def rescore_ledger_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: recompute flags and scores for the stored ledger, rewrite the ledger with
    them as a new snapshot and return the rows whose stored values differed."""
    from spendlens.sources.ledger_store import write_ledger
    from spendlens.sources.workspace import materialize, new_run_dir

    tx = ledger(spark, tables_dir)
    fresh = materialize(anomalies.detect_anomalies(tx))  # for both the new ledger and the changes
    flag_cols = ["is_amount_anomaly", "is_frequency_anomaly", "is_merchant_anomaly", "anomaly_score"]
    stored = tx.select("id", *[F.col(c).alias(f"stored_{c}") for c in flag_cols])
    j = fresh.join(stored, "id")
    changed = F.col("stored_anomaly_score").isNull()
    for c in flag_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"stored_{c}"))
    diff = j.where(changed).select("id", *flag_cols, F.col("stored_anomaly_score").alias("stored_score"))
    rewritten = tx.drop(*flag_cols).join(fresh, "id").select(*tx.columns)
    write_ledger(rewritten, new_run_dir(spark, LEDGER_ROWS))
    return diff


RESCORE_LEDGER_ANOMALIES_SQL = _FLAGS_SQL + """
SELECT id, a_flag AS is_amount_anomaly, f_flag AS is_frequency_anomaly, m_flag AS is_merchant_anomaly,
  score AS anomaly_score, anomaly_score AS stored_score
FROM flags
WHERE anomaly_score IS NULL OR a_flag <> is_amount_anomaly OR f_flag <> is_frequency_anomaly
  OR m_flag <> is_merchant_anomaly OR score <> anomaly_score
"""


def monthly_spend_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_spend_trend(ledger(spark, tables_dir))


MONTHLY_SPEND_TREND_SQL = """
WITH m AS (SELECT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, sum(amount) AS total,
             count(*) AS count FROM ledger_rows WHERE NOT coalesce(is_credit, false) GROUP BY ALL),
p AS (SELECT *, lag(total) OVER (PARTITION BY user_id ORDER BY month) AS prev FROM m)
SELECT user_id, month, CAST(total AS DECIMAL(28,2)) AS total, count, CAST(prev AS DECIMAL(28,2)) AS previous_total,
  CAST(total - prev AS DECIMAL(28,2)) AS change,
  CASE WHEN prev > 0 THEN 100.0 * CAST(total - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS change_pct
FROM p
"""


def recurring_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.recurring_spending(ledger(spark, tables_dir))


RECURRING_SPENDING_SQL = """
WITH m AS (SELECT user_id, merchant, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
             count(*) AS payments, sum(amount) AS total
           FROM ledger_rows WHERE NOT coalesce(is_credit, false) GROUP BY ALL),
r AS (SELECT *, month - to_months(CAST(row_number() OVER (PARTITION BY user_id, merchant ORDER BY month) AS INT)) AS run
      FROM m),
latest AS (SELECT user_id, CAST(date_trunc('month', max(transaction_date)) AS DATE) AS month FROM ledger_rows GROUP BY 1),
g AS (SELECT user_id, merchant, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INT) AS months,
        CAST(sum(payments) AS BIGINT) AS payments, CAST(sum(total) AS DECIMAL(28,2)) AS total
      FROM r GROUP BY user_id, merchant, run HAVING count(*) >= 3)
SELECT g.*, CAST(total AS DOUBLE) / months AS monthly, last_month = latest.month AS ongoing
FROM g JOIN latest USING (user_id)
"""


def peer_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.peer_spending(ledger(spark, tables_dir))


PEER_SPENDING_SQL = """
WITH months AS (SELECT user_id, count(DISTINCT date_trunc('month', transaction_date)) AS months FROM ledger_rows GROUP BY 1),
t AS (SELECT user_id, category, CAST(sum(amount) * 100 AS BIGINT) AS cents
      FROM ledger_rows WHERE NOT coalesce(is_credit, false) GROUP BY ALL),
u AS (SELECT user_id, category, (2 * cents + months) // (2 * months) AS cents FROM t JOIN months USING (user_id)),
p AS (SELECT *, count(*) OVER (PARTITION BY category) AS peers,
        rank() OVER (PARTITION BY category ORDER BY cents) - 1 AS below FROM u),
m AS (SELECT category, median(cents) / 100 AS peer_median FROM u GROUP BY 1)
SELECT user_id, category, CAST(CAST(cents AS DECIMAL(26,0)) * 0.01 AS DECIMAL(28,2)) AS monthly, peers, peer_median,
  100.0 * below / peers AS percentile
FROM p JOIN m USING (category)
"""
