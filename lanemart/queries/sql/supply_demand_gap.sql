-- uses: b2c_fact seller_roster
WITH demand AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start,
        delivery_state_code AS state_code, delivery_district AS district, sub_category,
        count(DISTINCT order_date || network_order_id) AS orders
    FROM b2c_fact
    GROUP BY ALL
), supply AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start,
        seller_state_code AS state_code, seller_district AS district, sub_category,
        count(DISTINCT provider_key) AS sellers
    FROM seller_roster
    GROUP BY ALL
)
SELECT
    month_start, state_code, district, sub_category,
    coalesce(orders, 0) AS order_count,
    coalesce(sellers, 0) AS listed_sellers,
    order_count / sellers AS orders_per_seller
FROM demand
FULL JOIN supply USING (month_start, state_code, district, sub_category)
WHERE state_code || district IS NOT NULL AND lower(sub_category) NOT IN ('', 'undefined')
