-- uses: shop_events
WITH cells AS (
    SELECT event_date, unnest(['Electronics', 'Apparel', 'Home', 'Toys']) AS category
    FROM (SELECT DISTINCT event_date FROM shop_events)
), daily AS (
    SELECT event_date AS date_key, category, coalesce(sum(earned), 0) AS revenue
    FROM cells LEFT JOIN shop_events USING (event_date, category)
    GROUP BY ALL
)
SELECT
    d.date_key,
    d.category,
    d.revenue,
    sum(if(e.date_key > d.date_key - 7, e.revenue, 0)) / 7 AS mean_7d,
    sum(if(e.date_key >= date_trunc('month', d.date_key), e.revenue, 0)) AS month_to_date,
    sum(if(e.date_key = d.date_key - 7, e.revenue, 0)) AS week_before
FROM daily d JOIN daily e ON e.category = d.category AND e.date_key <= d.date_key
GROUP BY d.date_key, d.category, d.revenue
