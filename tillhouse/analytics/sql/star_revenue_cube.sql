-- uses: shop_events, events_with_segment
WITH sales AS (
    SELECT
        printf('%04d-%02d', year(moment), month(moment)) AS sale_month,
        if(isodow(moment) >= 6, 'Weekend', 'Weekday') AS day_type,
        category,
        coalesce(segment_then, 'Unknown') AS segment,
        e.user_key,
        earned
    FROM shop_events e JOIN events_with_segment USING (event_id)
    WHERE e.event_type = 'purchase'
)
SELECT
    sale_month, day_type, category, segment,
    count(*) AS purchases, count(DISTINCT user_key) AS buyers, sum(earned) AS revenue
FROM sales
GROUP BY CUBE (sale_month, day_type, category, segment)
HAVING count(*) > 0
