"""DuckDB reference queries for the transaction feature jobs. Rolling windows are expressed as self-joins."""

_SECONDS = {"1h": 3600, "6h": 21600, "24h": 86400, "7d": 604800, "30d": 2592000}
_DAYS = ("24h", "7d", "30d")

PLACED = """placed AS (
    SELECT *, epoch_us(txn_ts) AS us, (isodow(txn_ts) >= 6)::INT AS weekend,
           (hour(txn_ts) >= 22 OR hour(txn_ts) <= 5)::INT AS night
    FROM (SELECT DISTINCT * EXCLUDE (memo) FROM card_transactions)
    WHERE customer_id IS NOT NULL AND txn_ts IS NOT NULL)"""

_EARLIER = "(b.us < a.us OR (b.us = a.us AND b.transaction_id <= a.transaction_id))"
WINDOW_PAIRS = f"placed a JOIN placed b ON a.customer_id = b.customer_id AND {_EARLIER} AND a.us - b.us < 2592000000000"


def within(label: str) -> str:
    """Return a FILTER clause that restricts an aggregate to row pairs within the window ``label``."""
    return f"FILTER (WHERE a.us - b.us < {_SECONDS[label] * 1_000_000})"


def _format_per_window(template: str, labels=tuple(_SECONDS)) -> str:
    return ", ".join(template.format(w=label, inside=within(label)) for label in labels)


def _feature_ctes(source: str) -> str:
    """Build the ``windowed`` and ``features`` CTEs, partitioned by the source's ``part`` column."""
    return f"""
windowed AS (
    SELECT a.part, a.transaction_id, a.customer_id, a.txn_ts, a.us, a.amount, a.weekend, a.night,
        {_format_per_window("count(*) {inside} AS n_{w}, avg(b.amount) {inside} AS avg_{w}, max(b.amount) {inside} AS max_{w}")},
        {_format_per_window("coalesce(stddev_samp(b.amount) {inside}, 0) AS std_{w}, sum(b.amount) {inside} AS sum_{w}")},
        {_format_per_window("avg(b.weekend) {inside} AS weekend_ratio_{w}, avg(b.night) {inside} AS night_ratio_{w}", _DAYS)}
    FROM {source} a JOIN {source} b
      ON a.part = b.part AND a.customer_id = b.customer_id AND {_EARLIER} AND a.us - b.us < 2592000000000
    GROUP BY ALL),
features AS (
    SELECT part, transaction_id, customer_id, txn_ts, {_format_per_window("n_{w} AS txn_count_{w}")},
        {_format_per_window("n_{w} / lag(n_{w}, 1, 1) OVER ordered - 1 AS txn_velocity_change_{w}")},
        {_format_per_window("avg_{w} AS avg_amount_{w}")}, {_format_per_window("max_{w}::DOUBLE AS max_amount_{w}")},
        {_format_per_window("std_{w} AS std_amount_{w}")}, {_format_per_window("sum_{w}::DOUBLE AS total_amount_{w}")},
        {_format_per_window("coalesce(std_{w} / IF(sum_{w} = 0, 1, avg_{w}), 0) AS spending_cv_{w}")},
        coalesce((amount - avg(amount) OVER whole) / coalesce(nullif(stddev_samp(amount) OVER whole, 0), 1), 0)
            AS amount_zscore,
        hour(txn_ts)::INT AS hour_of_day, (isodow(txn_ts) - 1)::INT AS day_of_week, day(txn_ts)::INT AS day_of_month,
        weekend AS is_weekend, night AS is_night, (hour(txn_ts) BETWEEN 9 AND 17)::INT AS is_business_hours,
        {_format_per_window("weekend_ratio_{w}", _DAYS)}, {_format_per_window("night_ratio_{w}", _DAYS)},
        (us - min(us) OVER whole) // 86400000000 AS account_age_days
    FROM windowed
    WINDOW whole AS (PARTITION BY part, customer_id),
           ordered AS (PARTITION BY part, customer_id ORDER BY us, transaction_id))"""


FEATURES = f"{PLACED}, everything AS (SELECT 0 AS part, * FROM placed), {_feature_ctes('everything')}"
IS_ANCHOR = "row_number() OVER (PARTITION BY part, customer_id ORDER BY txn_ts DESC, transaction_id) = 1"

TEMPORAL_FEATURES = (
    f"WITH {FEATURES} SELECT * EXCLUDE (part, account_age_days) FROM features"
)

CUSTOMER_SUMMARY = f"WITH {FEATURES} SELECT * EXCLUDE (part, transaction_id) FROM features QUALIFY {IS_ANCHOR}"

MONTHLY_FEATURES = f"""{PLACED},
known AS (
    SELECT part, placed.*
    FROM placed JOIN generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH) months(part)
      ON txn_ts < part AND posted_at < part),
{_feature_ctes("known")}"""

ROLLING_CUSTOM_WINDOWS = f"WITH {PLACED} " + " UNION ALL ".join(
    f"""
SELECT a.transaction_id, '{label}' AS window_label, a.customer_id, {seconds}::BIGINT AS window_seconds,
    count(b.amount) AS amount_count,
    IF(amount_count >= 3, sum(b.amount), NULL)::DOUBLE AS total_amount,
    IF(amount_count >= 3, avg(b.amount), NULL) AS avg_amount,
    IF(amount_count >= 3, min(b.amount), NULL)::DOUBLE AS min_amount,
    IF(amount_count >= 3, max(b.amount), NULL)::DOUBLE AS max_amount,
    IF(amount_count >= 3, stddev_samp(b.amount), NULL) AS std_amount
FROM {WINDOW_PAIRS} WHERE a.us - b.us < {seconds * 1_000_000} GROUP BY a.transaction_id, a.customer_id"""
    for label, seconds in (("12h", 43200), ("2w", 1209600), ("1m", 2592000))
)

_INCLUSIVE = "OVER (PARTITION BY customer_id ORDER BY floor(us / 1e6) RANGE BETWEEN {} PRECEDING AND CURRENT ROW)"

VELOCITY_INCLUSIVE = f"""
WITH {PLACED}
SELECT transaction_id, customer_id, txn_ts,
    {", ".join(f"count(*) {_INCLUSIVE.format(seconds)} AS txn_velocity_{label}" for label, seconds in _SECONDS.items())},
    coalesce(stddev_samp(amount) {_INCLUSIVE.format(604800)}, 0) AS spending_volatility_7d
FROM placed"""

AMOUNT_VELOCITY_CHANGE = f"""
WITH {PLACED},
totals AS (
    SELECT a.transaction_id, a.customer_id, a.txn_ts, (sum(b.amount) {within("7d")})::DOUBLE AS total_amount_7d
    FROM {WINDOW_PAIRS} GROUP BY ALL)
SELECT *, lag(total_amount_7d) OVER (PARTITION BY customer_id ORDER BY txn_ts, transaction_id) AS previous_total_7d,
    coalesce((total_amount_7d - previous_total_7d) / nullif(previous_total_7d, 0), 0) AS amount_velocity_change_7d
FROM totals"""

ZSCORE_POINT_IN_TIME = f"""
WITH {PLACED}
SELECT transaction_id, customer_id, txn_ts, count(amount) OVER history AS history_count,
    avg(amount) OVER history AS history_mean, stddev_samp(amount) OVER history AS history_std,
    coalesce((amount - history_mean) / coalesce(nullif(history_std, 0), 1), 0) AS amount_zscore
FROM placed WINDOW history AS (PARTITION BY customer_id ORDER BY txn_ts, transaction_id)"""

DIVERSITY_FEATURES = f"""
WITH {PLACED},
visits AS (
    SELECT a.transaction_id, count(b.merchant_id) AS n FROM {WINDOW_PAIRS} GROUP BY a.transaction_id, b.merchant_id),
concentration AS (
    SELECT transaction_id, sum(n * n) / nullif(sum(n) * sum(n), 0) AS merchant_concentration_30d
    FROM visits GROUP BY ALL),
counts AS (
    SELECT a.transaction_id, a.customer_id, a.txn_ts,
        count(DISTINCT b.merchant_id) {within("7d")} AS unique_merchants_7d,
        count(DISTINCT b.merchant_id) AS unique_merchants_30d,
        count(DISTINCT lower(trim(b.merchant_category))) AS unique_categories_30d
    FROM {WINDOW_PAIRS} GROUP BY ALL)
SELECT * FROM counts JOIN concentration USING (transaction_id)"""

UNIQUE_MERCHANTS_DAILY = f"""
WITH {PLACED}, days AS (SELECT DISTINCT customer_id, txn_ts::DATE AS activity_date FROM placed)
SELECT customer_id, activity_date, count(*) AS txn_count_30d,
    count(DISTINCT merchant_id) FILTER (WHERE activity_date - txn_ts::DATE < 7) AS unique_merchants_7d,
    count(DISTINCT merchant_id) AS unique_merchants_30d
FROM days JOIN placed USING (customer_id) WHERE activity_date - txn_ts::DATE BETWEEN 0 AND 29 GROUP BY ALL"""

BEHAVIOUR_SCORES = f"""
WITH {PLACED},
categories AS (
    SELECT customer_id, count(merchant_category) AS n FROM placed GROUP BY customer_id, lower(trim(merchant_category)))
SELECT customer_id, count(*) AS txn_count, count(DISTINCT merchant_id) AS merchant_count,
    CASE WHEN merchant_count > 1 THEN entropy(merchant_id) / log2(merchant_count) ELSE 0 END
        AS merchant_diversity_score,
    (SELECT sum(n * n) / nullif(sum(n) * sum(n), 0) FROM categories c WHERE c.customer_id = p.customer_id)
        AS category_concentration,
    avg(weekend) AS weekend_ratio
FROM placed p GROUP BY customer_id"""

SECTOR_EXPOSURE = """
SELECT customer_id, coalesce(sum(amount) FILTER (WHERE amount > 0), 0)::DOUBLE AS total_spend,
    coalesce(sum(amount) FILTER (WHERE amount > 0 AND risk_weight IS NULL), 0)::DOUBLE AS unrated_spend,
    coalesce(sum(amount * risk_weight) FILTER (WHERE amount > 0) / nullif(total_spend, 0), 0) AS sector_exposure_score
FROM (SELECT DISTINCT * FROM card_transactions) t
LEFT JOIN sector_weights w ON w.merchant_category = lower(trim(t.merchant_category))
WHERE customer_id IS NOT NULL GROUP BY customer_id"""

REGIONAL_UNEMPLOYMENT_DELTA = """
WITH dates AS (SELECT DISTINCT customer_id, event_date FROM default_labels),
known AS (
    SELECT customer_id, event_date, period_start, arg_max(unemployment_rate, published_at) AS rate
    FROM dates JOIN customer_profiles p USING (customer_id)
    JOIN regional_unemployment u ON lower(trim(p.region_name)) = lower(trim(u.region_name))
    WHERE unemployment_rate IS NOT NULL AND published_at <= event_date::TIMESTAMP GROUP BY ALL),
newest AS (
    SELECT * FROM known QUALIFY period_start = max(period_start) OVER (PARTITION BY customer_id, event_date))
SELECT d.customer_id, d.event_date, n.period_start, n.rate AS unemployment_rate,
    n.rate - k.rate AS regional_unemployment_delta
FROM dates d LEFT JOIN newest n USING (customer_id, event_date)
LEFT JOIN known k ON k.customer_id = d.customer_id AND k.event_date = d.event_date
    AND k.period_start = n.period_start - INTERVAL 1 MONTH"""

FEATURES_AT_LABEL_DATES = f"""
WITH {PLACED},
dates AS (SELECT DISTINCT customer_id, event_date FROM default_labels),
known AS (
    SELECT d.*, merchant_id, amount, weekend, night, (epoch_us(event_date::TIMESTAMP) - us) // 86400000000 AS age
    FROM dates d LEFT JOIN placed p
      ON p.customer_id = d.customer_id AND txn_ts <= event_date::TIMESTAMP AND posted_at <= event_date::TIMESTAMP)
SELECT customer_id, event_date, count(*) FILTER (WHERE age < 1) AS txn_count_24h,
    count(*) FILTER (WHERE age < 7) AS txn_count_7d, count(*) FILTER (WHERE age < 30) AS txn_count_30d,
    count(DISTINCT merchant_id) FILTER (WHERE age < 30) AS unique_merchants_30d,
    avg(amount) FILTER (WHERE age < 30) AS avg_amount_30d,
    (max(amount) FILTER (WHERE age < 30))::DOUBLE AS max_amount_30d,
    (sum(amount) FILTER (WHERE age < 30))::DOUBLE AS total_amount_30d,
    coalesce(stddev_samp(amount) FILTER (WHERE age < 30), 0) AS std_amount_30d,
    avg(weekend) FILTER (WHERE age < 30) AS weekend_ratio_30d, avg(night) FILTER (WHERE age < 30) AS night_ratio_30d,
    min(age) AS days_since_last_txn, max(age) AS days_since_first_txn
FROM known GROUP BY ALL"""

LATE_ROWS_REFRESH = f"""
WITH {PLACED}
SELECT a.transaction_id, a.customer_id, a.txn_ts,
    IF(a.posted_at < TIMESTAMP '2024-03-01', 'update', 'insert') AS change_type,
    count(*) {within("24h")} AS txn_count_24h, count(*) AS txn_count_30d, sum(b.amount)::DOUBLE AS total_amount_30d
FROM {WINDOW_PAIRS} GROUP BY ALL HAVING max(b.posted_at) >= TIMESTAMP '2024-03-01'"""
