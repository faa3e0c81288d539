-- uses: b2c_fact keyed_listings
WITH sales AS (
    SELECT provider_key, sub_category, order_date, count(DISTINCT network_order_id) AS order_count
    FROM b2c_fact
    WHERE provider_key || sub_category IS NOT NULL
    GROUP BY ALL
), listed AS (
    SELECT provider_key, sub_category, listing_date AS last_listed, max(category) AS listed_category
    FROM keyed_listings
    GROUP BY ALL
)
SELECT sales.*, last_listed, (order_date - last_listed)::INTEGER AS age_days, listed_category
FROM sales
ASOF LEFT JOIN listed
    ON listed.provider_key = sales.provider_key
    AND listed.sub_category = sales.sub_category
    AND order_date >= last_listed
