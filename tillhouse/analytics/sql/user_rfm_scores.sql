-- uses: shop_events
WITH buyers AS (
    SELECT
        user_key,
        (DATE '2024-03-11' - max(event_date))::INTEGER AS recency_days,
        count(*) AS purchases,
        sum(earned) AS revenue
    FROM shop_events
    WHERE event_type = 'purchase' AND user_key IS NOT NULL AND event_date < DATE '2024-03-11'
    GROUP BY user_key
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY round(revenue, 2)) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
