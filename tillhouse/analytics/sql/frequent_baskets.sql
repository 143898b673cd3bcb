-- uses: basket_items
WITH RECURSIVE all_baskets AS (
    SELECT count(DISTINCT (user_key, event_date)) AS n FROM basket_items
), held AS (
    SELECT user_key, event_date, [product_key] AS items, product_baskets AS baskets
    FROM basket_items
    WHERE product_baskets >= greatest(3, (SELECT n FROM all_baskets) / 2000)
    UNION ALL
    SELECT
        user_key, event_date, list_append(items, product_key),
        count(*) OVER (PARTITION BY items, product_key) AS shared
    FROM held JOIN basket_items USING (user_key, event_date)
    WHERE product_key > items[-1]
    QUALIFY shared >= greatest(3, (SELECT n FROM all_baskets) / 2000)
)
SELECT DISTINCT
    array_to_string(items, ',') AS products,
    len(items)::INTEGER AS set_size,
    baskets,
    baskets / (SELECT n FROM all_baskets) AS support
FROM held
