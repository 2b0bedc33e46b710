"""DuckDB reference queries for the ingestion jobs."""

_VALIDATED = r"""
objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS body
    FROM transaction_messages),
fields AS (
    SELECT message_id, received_at, payload, body,
        body ->> 'transaction_id' AS transaction_id, body ->> 'customer_id' AS customer_id,
        body ->> 'merchant_id' AS merchant_id, body ->> 'merchant_category' AS merchant_category,
        body ->> 'currency' AS currency, body ->> 'timestamp' AS time_text, body ->> 'amount' AS amount_text,
        CASE WHEN json_type(body, 'is_online') = 'BOOLEAN' THEN (body ->> 'is_online') = 'true' END AS is_online
    FROM objects),
validated AS (
    SELECT *,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
             THEN try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                  - coalesce(try_cast(ltrim(regexp_extract(time_text, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL),
                             INTERVAL 0 HOUR) END AS txn_ts,
        CASE WHEN regexp_full_match(amount_text, '-?\d{1,10}(\.\d{1,2})?')
             THEN try_cast(amount_text AS DECIMAL(12,2)) END AS amount,
        CASE WHEN body IS NULL THEN 'bad_json'
             WHEN coalesce(trim(transaction_id), '') = '' OR coalesce(trim(customer_id), '') = '' THEN 'missing_id'
             WHEN txn_ts IS NULL THEN 'bad_timestamp' WHEN amount IS NULL THEN 'bad_amount' END AS reason
    FROM fields),
newest AS (
    SELECT * FROM validated WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, message_id DESC) = 1)"""

_COLUMNS = "transaction_id, customer_id, merchant_id, merchant_category, amount, txn_ts, is_online, currency"

SILVER_TRANSACTIONS = (
    f"WITH {_VALIDATED} SELECT {_COLUMNS}, message_id, received_at FROM newest"
)

SILVER_QUARANTINE = f"""
WITH {_VALIDATED} SELECT message_id, received_at, payload, reason FROM validated WHERE reason IS NOT NULL"""

SILVER_UPSERT = f"""
WITH {_VALIDATED},
history AS (
    SELECT DISTINCT {_COLUMNS} FROM card_transactions
    WHERE customer_id IS NOT NULL AND txn_ts IS NOT NULL AND amount IS NOT NULL)
SELECT {_COLUMNS}, IF(transaction_id IN (SELECT transaction_id FROM history), 'amended', 'new') AS origin FROM newest
UNION ALL
SELECT {_COLUMNS}, 'history' FROM history ANTI JOIN newest USING (transaction_id)"""

TRANSACTION_QUALITY_REPORT = """
SELECT posted_at::DATE AS posted_date, count(*) AS row_count, count(DISTINCT transaction_id) AS txn_count,
    row_count - txn_count AS repeated_count,
    count(DISTINCT transaction_id) FILTER (WHERE t.customer_id IS NULL) AS missing_customer,
    count(DISTINCT transaction_id) FILTER (WHERE t.merchant_id IS NULL) AS missing_merchant,
    count(DISTINCT transaction_id) FILTER (WHERE amount IS NULL) AS missing_amount,
    count(DISTINCT transaction_id) FILTER (WHERE txn_ts IS NULL) AS missing_time,
    count(DISTINCT transaction_id) FILTER (WHERE t.customer_id IS DISTINCT FROM p.customer_id) AS unknown_customer,
    count(DISTINCT transaction_id) FILTER (WHERE t.merchant_id IS DISTINCT FROM m.merchant_id) AS unknown_merchant,
    count(DISTINCT transaction_id) FILTER (WHERE posted_at > txn_ts + INTERVAL 24 HOUR) AS late_count,
    count(DISTINCT transaction_id) FILTER (WHERE posted_at < txn_ts) AS early_count
FROM card_transactions t
LEFT JOIN customer_profiles p ON t.customer_id = p.customer_id LEFT JOIN merchants m ON t.merchant_id = m.merchant_id
GROUP BY posted_date"""
