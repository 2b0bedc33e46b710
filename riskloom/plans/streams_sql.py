"""DuckDB SQL batch queries equivalent to the streaming jobs' results after all input is processed."""

from riskloom.plans.features_sql import PLACED, WINDOW_PAIRS, within
from riskloom.plans.graph_sql import GRAPH
from riskloom.plans.monitoring_sql import RISK_LEVEL
from riskloom.plans.scoring_sql import scores
from riskloom.plans.store_sql import STORE
from riskloom.policy import VELOCITY_WINDOWS
from riskloom.schemas import FEATURE_GROUPS, MODEL_FEATURES

_SPENDING = "count(*) AS txn_count, sum(amount)::DOUBLE AS total_amount, max(amount)::DOUBLE AS max_amount"

BRONZE_INGEST = """
SELECT message_id, topic_partition, received_at, payload, received_at::DATE AS ingest_date FROM transaction_messages"""

STREAM_DEDUP = """
SELECT DISTINCT transaction_id, customer_id, merchant_id, amount, txn_ts, posted_at,
    CASE WHEN customer_id IS NULL OR txn_ts IS NULL OR amount IS NULL THEN 'invalid'
         WHEN posted_at > txn_ts + INTERVAL 24 HOUR THEN 'late' ELSE 'on_time' END AS route
FROM card_transactions"""

STREAM_VELOCITY_TUMBLING = f"""
WITH {PLACED}
SELECT customer_id, span || 'h' AS window_label, time_bucket(to_hours(span), txn_ts) AS window_start,
    window_start + to_hours(span) AS window_end, {_SPENDING}
FROM (SELECT *, unnest([1, 6, 24]) AS span FROM placed) GROUP BY ALL"""

STREAM_VELOCITY_SLIDING = f"""
WITH {PLACED}
SELECT customer_id, time_bucket(INTERVAL 6 HOUR, txn_ts) - to_hours(back) AS window_start,
    window_start + INTERVAL 24 HOUR AS window_end, {_SPENDING}
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM placed) WHERE posted_at <= txn_ts + INTERVAL 24 HOUR GROUP BY ALL"""

_VELOCITY = f"""{PLACED},
velocity AS (
    SELECT a.transaction_id, a.customer_id, a.txn_ts,
        {", ".join(f"count(*) {within(label)} AS txn_count_{label}" for label in VELOCITY_WINDOWS)}
    FROM {WINDOW_PAIRS} GROUP BY ALL)"""

STREAM_TRAILING_VELOCITY = f"WITH {_VELOCITY} SELECT * FROM velocity"

STREAM_SESSIONS = f"""
WITH {PLACED},
gaps AS (SELECT *, coalesce(us - lag(us) OVER (PARTITION BY customer_id ORDER BY us) > 1800000000, true) AS opens
    FROM placed),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY us) AS burst FROM gaps)
SELECT customer_id, min(txn_ts) AS first_txn_ts, max(txn_ts) AS last_txn_ts, {_SPENDING}
FROM numbered GROUP BY customer_id, burst"""

STREAM_GRAPH_EDGES = f"WITH {GRAPH} SELECT * EXCLUDE (avg_amount) FROM edges"

STREAM_LATEST_FEATURES = f"""
WITH {STORE} SELECT customer_id, feature_timestamp, created_at, {', '.join(MODEL_FEATURES)} FROM latest"""

STREAM_RISK_LEVEL_COUNTS = f"""
SELECT *, (sum(prediction_count) OVER (PARTITION BY model_version,
    risk_level ORDER BY metric_date))::BIGINT AS running_total
FROM (
    SELECT model_version, {RISK_LEVEL} AS risk_level, prediction_timestamp::DATE AS metric_date,
        count(DISTINCT prediction_id) AS prediction_count
    FROM model_predictions GROUP BY ALL)"""

STREAM_SCORING = f"""
WITH RECURSIVE {STORE},
served AS (
    SELECT request_id, received_at, w.* FROM scoring_requests r JOIN written w
      ON r.customer_id = w.customer_id AND feature_timestamp <= received_at AND created_at <= received_at
    WHERE endpoint = '/predict'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY feature_timestamp DESC, created_at DESC) = 1),
{scores("served", "request_id")}
SELECT request_id, customer_id, received_at AS prediction_timestamp, feature_timestamp, risk_score,
    {RISK_LEVEL} AS risk_level, received_at > feature_timestamp + INTERVAL 24 HOUR AS is_stale
FROM served JOIN scores ON id = request_id"""

STREAM_LIVE_SCORING = f"""
WITH RECURSIVE {STORE}, {_VELOCITY},
live AS (
    SELECT v.*, s.* EXCLUDE (customer_id, {", ".join(FEATURE_GROUPS["temporal"])})
    FROM velocity v ASOF JOIN snapshots s ON v.customer_id = s.customer_id AND v.txn_ts >= s.feature_timestamp),
{scores("live", "transaction_id")}
SELECT transaction_id, customer_id, feature_timestamp, txn_count_24h, txn_count_30d, risk_score,
    {RISK_LEVEL} AS risk_level
FROM live JOIN scores ON id = transaction_id"""
