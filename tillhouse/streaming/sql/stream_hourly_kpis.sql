-- uses: first_messages
SELECT
    date_trunc('hour', moment) AS hour_start,
    count(*) AS events,
    count(*) FILTER (event_type = 'page_view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(if(event_type = 'purchase' AND isfinite(amount), amount, 0)) AS revenue
FROM first_messages
WHERE moment IS NOT NULL
GROUP BY hour_start
