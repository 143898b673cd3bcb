SELECT
    'event_id' AS column_name,
    count(*) AS row_count,
    count(*) - count(event_id) AS null_count,
    count(DISTINCT event_id) AS distinct_count,
    min(length(event_id))::DOUBLE AS min_value,
    max(length(event_id))::DOUBLE AS max_value
FROM raw_events
UNION ALL
SELECT
    'user_key', count(*), count(*) - count(user_key), count(DISTINCT user_key),
    min(user_key), max(user_key)
FROM raw_events
UNION ALL
SELECT
    'product_key', count(*), count(*) - count(product_key), count(DISTINCT product_key),
    min(product_key), max(product_key)
FROM raw_events
UNION ALL
SELECT
    'event_type', count(*), count(*) - count(event_type), count(DISTINCT event_type),
    min(length(event_type)), max(length(event_type))
FROM raw_events
UNION ALL
SELECT
    'quantity', count(*), count(*) - count(quantity), count(DISTINCT quantity),
    min(quantity), max(quantity)
FROM raw_events
UNION ALL
SELECT
    'amount', count(*), count(*) - count(amount), count(DISTINCT amount),
    min(amount) FILTER (isfinite(amount)), max(amount) FILTER (isfinite(amount))
FROM raw_events
UNION ALL
SELECT
    'event_ts', count(*), count(*) - count(event_ts), count(DISTINCT event_ts),
    min(event_ts), max(event_ts)
FROM raw_events
