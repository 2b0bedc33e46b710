"""DuckDB reference queries for the feature store jobs."""

from riskloom.plans.features_sql import IS_ANCHOR, MONTHLY_FEATURES, PLACED
from riskloom.schemas import MODEL_FEATURES, STORED_FEATURES
from riskloom.store.gold import BACKFILLED_FEATURES

_STORED = ", ".join(STORED_FEATURES)
IN_TRAINING = "BETWEEN DATE '2023-01-01' AND DATE '2024-01-31'"

STORE = f"""
written AS (
    SELECT DISTINCT * REPLACE ({", ".join(f"IF(isfinite({name}), {name}, NULL) AS {name}" for name in STORED_FEATURES)})
    FROM customer_features),
snapshots AS (
    SELECT * FROM written QUALIFY created_at = max(created_at) OVER (PARTITION BY customer_id, feature_timestamp)),
latest AS (SELECT * FROM snapshots QUALIFY feature_timestamp = max(feature_timestamp) OVER (PARTITION BY customer_id)),
kept_labels AS (
    SELECT DISTINCT customer_id, event_date, is_default FROM default_labels
    QUALIFY created_at = max(created_at) OVER (PARTITION BY customer_id, event_date)),
dataset AS (
    SELECT l.*, s.* EXCLUDE (customer_id) FROM kept_labels l
    ASOF JOIN snapshots s ON l.customer_id = s.customer_id AND l.event_date::TIMESTAMP >= s.feature_timestamp),
labelled AS (SELECT * FROM dataset WHERE is_default IS NOT NULL),
training AS (SELECT * FROM labelled WHERE event_date {IN_TRAINING})"""


def unpivot_sql(table: str, features=MODEL_FEATURES, keep: str = "customer_id") -> str:
    """Build a subquery that unpivots ``table`` to one row per input row and feature."""
    values = ", ".join(f"{name}::DOUBLE" for name in features)
    return f"(SELECT {keep}, unnest({list(features)}) AS feature_name, unnest([{values}]) AS value FROM {table})"


LATEST_FEATURES = f"WITH {STORE} SELECT * FROM latest"

FEATURE_STORE_UPSERT = f"""
WITH {STORE} SELECT * REPLACE (coalesce(feature_version, 'v1') AS feature_version) FROM snapshots"""

TRAINING_DATASET = f"WITH {STORE} SELECT * EXCLUDE (created_at) FROM dataset"

STORE_SETUP = f"""
WITH {STORE}
SELECT 'customer_features' AS object_name, 'table' AS object_kind, count(*) AS row_count,
    (SELECT count(*) FROM customer_features) - count(*) AS superseded_rows FROM snapshots
UNION ALL SELECT 'labels', 'table', count(*), (SELECT count(*) FROM default_labels) - count(*) FROM kept_labels
UNION ALL SELECT 'model_predictions', 'table', count(DISTINCT prediction_id), count(*) - count(DISTINCT prediction_id)
    FROM model_predictions
UNION ALL SELECT 'feature_drift_metrics', 'table', 0, 0
UNION ALL SELECT 'model_performance_metrics', 'table', 0, 0
UNION ALL SELECT 'v_latest_customer_features', 'view', count(*), 0 FROM latest
UNION ALL SELECT 'v_training_dataset', 'view', count(*), 0 FROM dataset"""

FEATURE_STORE_BACKFILL = f"""
WITH {MONTHLY_FEATURES}
SELECT customer_id, part AS feature_timestamp, txn_ts AS last_txn_ts, {", ".join(BACKFILLED_FEATURES)}
FROM features QUALIFY {IS_ANCHOR}"""

FEATURE_LOOKUP = f"""
WITH {STORE},
named AS (
    SELECT request_id, customer_id FROM scoring_requests WHERE endpoint = '/predict'
    UNION SELECT request_id, unnest(customer_ids) FROM scoring_requests WHERE endpoint = '/predict/batch')
SELECT customer_id, request_count, feature_timestamp IS NOT NULL AS is_found, feature_timestamp, {_STORED}
FROM (SELECT customer_id, count(*) AS request_count FROM named WHERE customer_id IS NOT NULL GROUP BY ALL)
LEFT JOIN latest USING (customer_id)"""

FEATURE_STATS = f"""
WITH {STORE}
SELECT feature_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, max(value) AS max_value
FROM {unpivot_sql("latest", STORED_FEATURES)} GROUP BY ALL"""

FEATURE_FRESHNESS = f"""
WITH {STORE}, {PLACED}
SELECT customer_id, feature_timestamp, max(txn_ts) AS last_txn_ts,
    (epoch_us((SELECT max(feature_timestamp) FROM latest)) - epoch_us(feature_timestamp)) / 3.6e9 AS age_hours,
    IF(last_txn_ts < feature_timestamp, 0, (max(us) - epoch_us(feature_timestamp)) / 3.6e9) AS source_lag_hours,
    count(txn_ts) FILTER (WHERE feature_timestamp IS NULL OR txn_ts > feature_timestamp) AS unseen_txn_count,
    coalesce((SELECT max(feature_timestamp) FROM latest) > feature_timestamp + INTERVAL 24 HOUR, true) AS is_stale
FROM latest FULL JOIN placed USING (customer_id) GROUP BY customer_id, feature_timestamp"""

POINT_IN_TIME_AUDIT = f"""
WITH {STORE},
aged AS (
    SELECT l.*, d.created_at, (epoch_us(l.event_date::TIMESTAMP) - epoch_us(d.feature_timestamp)) / 3.6e9 AS age
    FROM kept_labels l LEFT JOIN dataset d USING (customer_id, event_date))
SELECT date_trunc('month', event_date)::DATE AS month_start, count(*) AS label_count,
    count(*) - count(is_default) AS undecided_count, count(*) - count(age) AS no_snapshot_count,
    count(*) FILTER (WHERE age > 24) AS stale_count,
    count(*) FILTER (WHERE created_at > event_date::TIMESTAMP) AS written_late_count, avg(age) AS mean_age_hours
FROM aged GROUP BY ALL"""

TRAINING_MATRIX = f"""
WITH {STORE}
SELECT customer_id, event_date, is_default,
    {", ".join(f"coalesce({name}, median({name}::DOUBLE) OVER ()) AS {name}" for name in MODEL_FEATURES)}
FROM training"""

TRAINING_MATRIX_COMPLETE = f"""
WITH {STORE},
chosen AS (
    SELECT customer_id, event_date, is_default, txn_count_1h, txn_count_6h, txn_count_24h, txn_count_7d, txn_count_30d,
        spending_cv_7d, spending_cv_30d, amount_zscore, pagerank_score, degree_centrality, weighted_degree,
        community_size, community_density, num_merchants, avg_neighbor_degree
    FROM training)
SELECT customer_id, event_date, is_default, COLUMNS(* EXCLUDE (customer_id, event_date, is_default))::DOUBLE
FROM chosen WHERE COLUMNS(*) IS NOT NULL"""

_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in MODEL_FEATURES)

MISSING_VALUE_STRATEGIES = f"""
WITH {STORE}, cells AS {unpivot_sql("training", keep=f"{_COMPLETE} AS complete")},
profile AS (
    SELECT feature_name, 1 - count(value) / count(*) AS missing_rate, median(value) AS middle, avg(value) AS mean
    FROM cells GROUP BY ALL),
strategies AS (
    SELECT *, unnest(['median', 'mean', 'zero', 'drop']) AS strategy, unnest([middle, mean, 0, NULL]) AS fill_value
    FROM (SELECT *, avg(missing_rate) OVER () AS overall_missing_rate FROM profile)),
afterwards AS (
    SELECT *, complete OR strategy != 'drop' AS stays, IF(stays, coalesce(value, fill_value), NULL) AS filled
    FROM strategies JOIN cells USING (feature_name))
SELECT strategy, feature_name, missing_rate, overall_missing_rate, fill_value,
    count(*) FILTER (WHERE stays) AS sample_count, avg(filled) AS mean_after, stddev_samp(filled) AS std_after
FROM afterwards GROUP BY ALL"""

DATE_SPLITS = f"""
WITH {STORE}
SELECT customer_id, event_date,
    CASE WHEN event_date {IN_TRAINING} THEN 'train'
         WHEN month(event_date) = 2 THEN 'validation' ELSE 'test' END AS split,
    is_default, feature_timestamp
FROM labelled WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-31'"""
