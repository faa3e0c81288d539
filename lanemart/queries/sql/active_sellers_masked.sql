-- uses: seller_roster
WITH levels AS (
    SELECT 'district' AS geo_level, * FROM seller_roster
    UNION ALL
    SELECT 'state', * REPLACE (NULL AS seller_district) FROM seller_roster
)
SELECT
    date_trunc('month', order_date)::DATE AS month_start,
    geo_level,
    seller_state_code,
    seller_district,
    category,
    CASE WHEN count(DISTINCT provider_key) >= 3 THEN count(DISTINCT provider_key) END AS active_sellers,
    count(DISTINCT provider_key) < 3 AS is_masked
FROM levels
GROUP BY ALL
