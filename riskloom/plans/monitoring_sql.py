"""DuckDB reference queries for the monitoring jobs. Metrics are computed from their pairwise definitions."""

from riskloom.plans.store_sql import IN_TRAINING, STORE, unpivot_sql
from riskloom.schemas import STORED_FEATURES

RISK_LEVEL = """
CASE WHEN risk_score < 0.3 THEN 'low' WHEN risk_score < 0.7 THEN 'medium' WHEN risk_score <= 1 THEN 'high' END"""

_PREDICTIONS = "predictions AS (SELECT DISTINCT *, prediction_timestamp::DATE AS metric_date FROM model_predictions)"

OUTCOMES = f"""{STORE}, {_PREDICTIONS},
matched AS (
    SELECT prediction_id, p.customer_id, model_version, metric_date, risk_score,
        arg_min(is_default, event_date) AS is_default
    FROM predictions p LEFT JOIN kept_labels l
      ON p.customer_id = l.customer_id AND is_default IS NOT NULL AND event_date - metric_date BETWEEN 0 AND 30
    GROUP BY ALL),
outcomes AS (SELECT * FROM matched WHERE is_default IS NOT NULL)"""


def metrics(source: str, keys: str) -> str:
    """Build CTEs ending in ``metrics``, with one row per ``keys`` group of ``source`` that contains both classes."""
    return f"""
numbered AS (
    SELECT {keys}, risk_score, is_default, row_number() OVER () AS id,
        risk_score >= quantile_cont(risk_score, 0.9) OVER (PARTITION BY {keys}) - 1e-13 AS riskiest FROM {source}),
standings AS (
    SELECT {keys}, a.id, a.risk_score, a.is_default, a.riskiest,
        avg((sign(a.risk_score - b.risk_score) + 1) / 2) FILTER (WHERE NOT b.is_default) AS wins,
        avg(b.is_default::INT) FILTER (WHERE b.risk_score >= a.risk_score) AS precision_here,
        avg((b.risk_score <= a.risk_score)::INT) FILTER (WHERE b.is_default)
            - avg((b.risk_score <= a.risk_score)::INT) FILTER (WHERE NOT b.is_default) AS gap
    FROM numbered a JOIN numbered b USING ({keys}) GROUP BY ALL),
metrics AS (
    SELECT {keys}, avg(wins) FILTER (WHERE is_default) AS auc_roc,
        avg(precision_here) FILTER (WHERE is_default) AS auc_pr,
        max(abs(gap)) AS ks_statistic, 2 * auc_roc - 1 AS gini_coefficient,
        avg(is_default::INT) FILTER (WHERE riskiest) AS precision_at_10,
        avg(riskiest::INT) FILTER (WHERE is_default) AS recall_at_10,
        2 * sum((is_default AND risk_score >= 0.5)::INT) / sum(is_default::INT + (risk_score >= 0.5)::INT)
            AS f1_at_threshold
    FROM standings GROUP BY {keys} HAVING count(DISTINCT is_default) = 2)"""


GATE_PASSED = """coalesce(round(auc_roc, 9) >= 0.75 AND round(ks_statistic, 9) >= 0.40
    AND round(gini_coefficient, 9) >= 0.50, false) AS gate_passed"""
_COUNTS = (
    "count(*) AS labelled_count, count(*) FILTER (WHERE is_default) AS default_count"
)

PERFORMANCE_MONITOR = f"""
WITH {OUTCOMES}, {metrics("outcomes", "model_version, metric_date")}
SELECT *, coalesce(round(auc_roc, 9) < 0.70 OR round(ks_statistic, 9) < 0.35, false) AS alert
FROM (
    SELECT model_version, metric_date, count(*) AS total_predictions,
        count(*) FILTER (WHERE {RISK_LEVEL} = 'low') AS low_risk_count,
        count(*) FILTER (WHERE {RISK_LEVEL} = 'medium') AS medium_risk_count,
        count(*) FILTER (WHERE {RISK_LEVEL} = 'high') AS high_risk_count, count(is_default) AS labelled_count
    FROM matched GROUP BY ALL)
LEFT JOIN metrics USING (model_version, metric_date)"""

MODEL_EVALUATION = f"""
WITH {OUTCOMES}, {metrics("outcomes", "model_version")}
SELECT *, {GATE_PASSED}
FROM (SELECT model_version, {_COUNTS} FROM outcomes GROUP BY ALL) LEFT JOIN metrics USING (model_version)"""

ROLLING_AUC = f"""
WITH {OUTCOMES}, weeks AS (SELECT *, metric_date + unnest(range(7))::INT AS window_end_date FROM outcomes),
{metrics("weeks", "model_version, window_end_date")}
SELECT counts.*, auc_roc FROM (SELECT model_version, window_end_date, {_COUNTS} FROM weeks GROUP BY ALL) counts
LEFT JOIN metrics USING (model_version, window_end_date)"""

SEGMENT_BIAS_REPORT = f"""
WITH {OUTCOMES},
segments AS (
    SELECT o.*, unnest(['age_band', 'income_band', 'region_name']) AS attribute_name,
        coalesce(lower(trim(unnest([age_band, income_band, region_name]))), 'unknown') AS segment,
        (o.risk_score >= 0.5)::INT AS flagged
    FROM outcomes o LEFT JOIN customer_profiles USING (customer_id)),
{metrics("segments", "model_version, attribute_name, segment")}
SELECT rates.*, auc_roc FROM (
    SELECT model_version, attribute_name, segment, count(*) AS labelled_count, avg(is_default::INT) AS default_rate,
        avg(risk_score) AS mean_score, avg(flagged) AS flagged_rate,
        avg(flagged) FILTER (WHERE is_default) AS true_positive_rate,
        avg(flagged) FILTER (WHERE NOT is_default) AS false_positive_rate
    FROM segments GROUP BY ALL) rates
LEFT JOIN metrics USING (model_version, attribute_name, segment)"""

CONFUSION_MATRIX = f"""
WITH {OUTCOMES},
cells AS (
    SELECT *, unnest([true, true, false, false]) AS actual, unnest([true, false, true, false]) AS decided FROM outcomes)
SELECT model_version, actual AS is_default, decided AS predicted_default,
    count(*) FILTER (WHERE cells.is_default = actual AND (risk_score >= 0.5) = decided) AS prediction_count,
    prediction_count / nullif(count(*) FILTER (WHERE cells.is_default = actual), 0) AS class_share
FROM cells GROUP BY model_version, actual, decided"""

CALIBRATION_CURVE = f"""
WITH {OUTCOMES}
SELECT model_version, len([k FOR k IN range(1, 10) IF k / 10 <= risk_score])::INT AS score_bin,
    count(*) AS prediction_count, avg(risk_score) AS mean_score, avg(is_default::INT) AS default_rate
FROM outcomes GROUP BY ALL"""


def _isotonic_regression_sql(source: str) -> str:
    """Build an isotonic regression query using the max-min formula.

    The fitted value at a score is the maximum over interval starts at or below it of the minimum default rate
    over interval ends at or above it.
    """
    return f"""
WITH {OUTCOMES},
scores AS (
    SELECT model_version, risk_score, count(*) AS n, count(*) FILTER (WHERE is_default) AS d
    FROM {source} GROUP BY ALL),
running AS (
    SELECT *, sum(n) OVER w AS n_through, sum(d) OVER w AS d_through FROM scores
    WINDOW w AS (PARTITION BY model_version ORDER BY risk_score)),
spans AS (
    SELECT b.*, min((b.d_through - a.d_through + a.d) / (b.n_through - a.n_through + a.n))
        OVER (PARTITION BY a.model_version, a.risk_score ORDER BY b.risk_score DESC) AS least_mean
    FROM running a JOIN running b ON a.model_version = b.model_version AND a.risk_score <= b.risk_score)
SELECT model_version, risk_score, n AS prediction_count, d AS default_count, max(least_mean) AS calibrated_score
FROM spans GROUP BY ALL"""


ISOTONIC_CALIBRATION = _isotonic_regression_sql("outcomes")

RECALIBRATED_PREDICTIONS = f"""
WITH {_PREDICTIONS}, maps AS ({_isotonic_regression_sql(f"outcomes WHERE metric_date {IN_TRAINING}")})
SELECT *, {RISK_LEVEL} AS risk_level, {RISK_LEVEL.replace("risk_score", "calibrated_score")} AS calibrated_level
FROM (
    SELECT prediction_id, customer_id, model_version, p.risk_score, metric_date,
        coalesce(max(m.calibrated_score) FILTER (WHERE m.risk_score <= p.risk_score), min(m.calibrated_score))
            AS calibrated_score
    FROM predictions p LEFT JOIN maps m USING (model_version) WHERE metric_date > DATE '2024-01-31' GROUP BY ALL)"""

PREDICTION_AUDIT_TRAIL = f"""
WITH {STORE}, {_PREDICTIONS},
in_force AS (
    SELECT p.*, feature_timestamp, [{", ".join(f"{name}::DOUBLE" for name in STORED_FEATURES)}] AS stored
    FROM predictions p LEFT JOIN written w
      ON p.customer_id = w.customer_id AND feature_timestamp <= prediction_timestamp
          AND w.created_at <= prediction_timestamp
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY feature_timestamp DESC, w.created_at DESC) = 1),
reasons AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS reason_rank,
        unnest([{", ".join(f"top_feature_{n}" for n in range(1, 6))}]) AS feature_name,
        unnest([{", ".join(f"top_feature_{n}_contribution" for n in range(1, 6))}]) AS contribution
    FROM in_force)
SELECT prediction_id, reason_rank, customer_id, {RISK_LEVEL} AS risk_level, feature_name, contribution,
    feature_timestamp,
    stored[list_position({list(STORED_FEATURES)}, feature_name)] AS feature_value
FROM reasons WHERE feature_name IS NOT NULL"""

_PSI_TERM = "(greatest({c}, 1e-4) - greatest({b}, 1e-4)) * ln(greatest({c}, 1e-4) / greatest({b}, 1e-4))"

# _PSI and _KS both require the CTEs base(subject, value) and recent(subject, period, value).
_PSI = f"""
sorted AS (SELECT subject, list(value ORDER BY value) AS ascending FROM base GROUP BY ALL),
deciles AS (SELECT subject, [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM sorted),
base_bins AS (
    SELECT subject, list(len([e FOR e IN cuts IF e < value])) AS usual
    FROM base JOIN deciles USING (subject) GROUP BY ALL),
recent_bins AS (
    SELECT subject, period, list(len([e FOR e IN cuts IF e < value])) AS seen
    FROM recent JOIN deciles USING (subject) GROUP BY ALL),
shares AS (
    SELECT subject, period, len([x FOR x IN seen IF x = bin]) / len(seen) AS c,
        len([x FOR x IN usual IF x = bin]) / len(usual) AS b
    FROM (SELECT *, unnest(range(10)) AS bin FROM recent_bins JOIN base_bins USING (subject))),
psi AS (SELECT subject, period, sum({_PSI_TERM.format(c="c", b="b")}) AS psi_score FROM shares GROUP BY ALL)"""

_KS = """
steps AS (
    SELECT subject, period, value, 1 / count(*) OVER (PARTITION BY subject, period) AS step FROM recent
    UNION ALL
    SELECT subject, period, value, -1 / count(*) OVER (PARTITION BY subject, period)
    FROM base JOIN (SELECT DISTINCT subject, period FROM recent) USING (subject)),
ks AS (
    SELECT subject, period, max(abs(gap)) AS ks_statistic
    FROM (SELECT *, sum(step) OVER (PARTITION BY subject, period ORDER BY value) AS gap FROM steps)
    WHERE subject IN (SELECT subject FROM base) GROUP BY ALL)"""

FEATURE_VALUES = f"""{STORE},
cells AS (
    SELECT feature_name AS subject, day, value FROM {unpivot_sql("snapshots", keep="feature_timestamp::DATE AS day")}
    WHERE value IS NOT NULL),
base AS (SELECT * FROM cells WHERE day {IN_TRAINING})"""

DRIFT_MONITOR = f"""
WITH {FEATURE_VALUES}, recent AS (SELECT *, day AS period FROM cells WHERE day > DATE '2024-01-31'), {_PSI}, {_KS}
SELECT subject AS feature_name, period AS metric_date, count(*) AS value_count, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    quantile_cont(value, 0.99) AS p99, psi_score, ks_statistic, coalesce(psi_score > 0.2, false) AS drift_detected
FROM recent LEFT JOIN psi USING (subject, period) LEFT JOIN ks USING (subject, period) GROUP BY ALL"""

RETRAIN_TRIGGER = f"""
WITH {FEATURE_VALUES}, recent AS (SELECT *, date_trunc('month', day)::DATE AS period FROM cells), {_PSI}
SELECT period AS month_start, snapshot_count, count(psi_score) AS features_checked,
    count(*) FILTER (WHERE psi_score > 0.2) AS features_drifted,
    coalesce(string_agg(subject, ',' ORDER BY subject) FILTER (WHERE psi_score > 0.2), '') AS drifted_names,
    max(psi_score) AS max_psi, features_drifted > 0 AS retrain
FROM (SELECT date_trunc('month', feature_timestamp)::DATE AS period, count(*) AS snapshot_count
    FROM snapshots GROUP BY ALL)
LEFT JOIN psi USING (period) GROUP BY period, snapshot_count"""

SCORE_DRIFT = f"""
WITH {_PREDICTIONS},
aged AS (
    SELECT model_version AS subject, metric_date AS period, risk_score AS value,
        metric_date - min(metric_date) OVER (PARTITION BY model_version) AS age FROM predictions),
base AS (SELECT subject, value FROM aged WHERE age < 14), recent AS (SELECT * FROM aged WHERE age >= 14), {_PSI}, {_KS}
SELECT subject AS model_version, period AS metric_date, count(*) AS prediction_count, avg(value) AS mean_score,
    psi_score, ks_statistic, psi_score > 0.2 AS drift_detected
FROM recent JOIN psi USING (subject, period) JOIN ks USING (subject, period) GROUP BY ALL"""

TARGET_DRIFT = f"""
WITH {STORE},
months AS (
    SELECT date_trunc('month', event_date)::DATE AS month_start, count(*) AS label_count,
        avg(is_default::INT) AS default_rate,
        (SELECT avg(is_default::INT) FROM kept_labels WHERE event_date {IN_TRAINING}) AS baseline_rate
    FROM kept_labels WHERE is_default IS NOT NULL GROUP BY month_start)
SELECT *, IF(baseline_rate IS NULL, NULL, {_PSI_TERM.format(c="default_rate", b="baseline_rate")}
        + {_PSI_TERM.format(c="1 - default_rate", b="1 - baseline_rate")}) AS psi_score,
    coalesce(psi_score > 0.2, false) AS drift_detected
FROM months"""

DRIFT_CHI2 = f"""
WITH cells AS (
    SELECT txn_ts::DATE AS metric_date, unnest(['merchant_category', 'currency', 'is_online']) AS attribute_name,
        coalesce('=' || lower(trim(unnest([merchant_category, currency, is_online::VARCHAR]))), 'null') AS value
    FROM (SELECT DISTINCT * FROM card_transactions)),
base AS (
    SELECT attribute_name, value, count(*) / sum(count(*)) OVER (PARTITION BY attribute_name) AS share
    FROM cells WHERE metric_date {IN_TRAINING} GROUP BY attribute_name, value),
counts AS (SELECT *, count(*) AS observed FROM cells WHERE metric_date > DATE '2024-01-31' GROUP BY ALL),
days AS (
    SELECT attribute_name, metric_date, sum(observed)::BIGINT AS txn_count,
        sum(IF(share IS NULL, observed, 0))::BIGINT AS unseen_count
    FROM counts LEFT JOIN base USING (attribute_name, value) GROUP BY ALL),
terms AS (
    SELECT days.*, share, coalesce(observed, 0) AS observed, nullif(share * (txn_count - unseen_count), 0) AS expected
    FROM days LEFT JOIN base USING (attribute_name) LEFT JOIN counts USING (attribute_name, metric_date, value))
SELECT attribute_name, metric_date, txn_count, unseen_count,
    sum((observed - expected) ^ 2 / expected) AS chi2_statistic,
    greatest(count(share) - 1, 0)::INT AS degrees_of_freedom
FROM terms GROUP BY ALL"""

LATENCY_HISTOGRAM = """
WITH observed AS (
    SELECT received_at::DATE AS request_date, endpoint, unnest(['latency_seconds', 'feature_fetch_seconds']) AS measure,
        unnest([latency_seconds, feature_fetch_seconds]) AS took
    FROM (SELECT DISTINCT * FROM scoring_requests) WHERE endpoint IN ('/predict', '/predict/batch'))
SELECT request_date, endpoint, measure, upper_bound,
    count(*) FILTER (WHERE took <= upper_bound::DOUBLE) AS cumulative_count,
    coalesce(sum(took) FILTER (WHERE took <= upper_bound::DOUBLE), 0) AS cumulative_seconds
FROM (SELECT *, unnest(['0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '1.0', '+Inf']) AS upper_bound
    FROM observed)
WHERE took IS NOT NULL GROUP BY ALL"""

REQUEST_THROUGHPUT = """
WITH ticks AS (
    SELECT endpoint, date_trunc('second', received_at) AS tick, count(DISTINCT request_id) AS n
    FROM scoring_requests GROUP BY ALL)
SELECT endpoint, date_trunc('hour', tick) AS hour_start, sum(n)::BIGINT AS request_count,
    sum(n) / 3600 AS requests_per_second, max(n) AS peak_per_second, first(tick ORDER BY n DESC, tick) AS peak_second
FROM ticks GROUP BY ALL"""
