-- uses: neighbouring_versions
SELECT * FROM (
    UNPIVOT (
        SELECT
            user_key,
            sum(copies - 1)::BIGINT AS repeated,
            count(*) FILTER (valid_to IS NULL) - 1 AS several_open,
            (count(*) FILTER (valid_to IS NULL) = 0)::BIGINT AS none_open,
            count(*) FILTER (valid_to <= valid_from) AS backwards,
            count(*) FILTER (earlier_from IS NOT NULL AND coalesce(earlier_to > valid_from, true)) AS overlap,
            count(*) FILTER (earlier_to < valid_from) AS gap,
            count(*) FILTER (earlier_from IS NOT NULL AND earlier_segment IS NOT DISTINCT FROM segment) AS no_change
        FROM neighbouring_versions
        GROUP BY user_key
    ) ON COLUMNS(* EXCLUDE (user_key)) INTO NAME problem VALUE n
)
WHERE n > 0
