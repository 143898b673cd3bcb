UNPIVOT (
    SELECT
        count(*) - count(e.event_id) AS event_id,
        count(*) - count(*) FILTER (e.user_key BETWEEN 1 AND 1000) AS user_key,
        count(*) - count(*) FILTER (e.product_key BETWEEN 1 AND 100) AS product_key,
        count(*) - count(*) FILTER (e.event_type IN ('page_view', 'add_to_cart', 'purchase')) AS event_type,
        count(*) - count(*) FILTER (
            if(e.event_type IN ('add_to_cart', 'purchase'), e.quantity BETWEEN 1 AND 5, e.quantity = 0)
        ) AS quantity,
        count(*) - count(*) FILTER (if(e.event_type = 'purchase', e.amount BETWEEN 10 AND 500, e.amount = 0)) AS amount,
        count(*) FILTER (isfinite(e.amount) AND abs(e.amount - round(e.amount, 2)) > 0.000001) AS amount_cents,
        count(*) - count(e.event_ts) AS event_ts
    FROM raw_events e
) ON COLUMNS(*) INTO NAME rule VALUE failures
