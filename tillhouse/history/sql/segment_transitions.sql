-- uses: neighbouring_versions
SELECT
    date_trunc('month', valid_from)::DATE AS month_start,
    earlier_segment AS from_segment,
    segment AS to_segment,
    count(*) AS moves,
    count(DISTINCT user_key) AS users,
    avg((epoch_us(valid_from) - epoch_us(earlier_from)) / 86400e6) AS mean_days
FROM neighbouring_versions
WHERE user_key IS NOT NULL AND earlier_from IS NOT NULL AND earlier_segment IS DISTINCT FROM segment
GROUP BY ALL
