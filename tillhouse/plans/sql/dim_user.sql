SELECT
    k AS user_key,
    format('USER-{}', k) AS user_id,
    format('User {}', k) AS user_name,
    if(k % 3 = 0, 'Premium', if(k % 2 = 0, 'Active', 'New')) AS segment
FROM (SELECT DISTINCT user_key AS k FROM raw_events)
