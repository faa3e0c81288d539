-- uses: b2c_fact
SELECT
    date_trunc('month', order_date)::DATE AS month_start,
    CASE grouping(delivery_state_code, delivery_district)
        WHEN 0 THEN 'district' WHEN 1 THEN 'state' ELSE 'nation'
    END AS geo_level,
    delivery_state_code,
    delivery_district,
    grouping(consolidated_categories) = 1 AS all_categories,
    consolidated_categories AS category,
    count(DISTINCT order_date || network_order_id) AS order_count,
    sum(total_items) AS total_items,
    count(DISTINCT provider_key) AS seller_count,
    count(DISTINCT delivery_pincode) AS pincode_count
FROM b2c_fact
GROUP BY month_start, ROLLUP (delivery_state_code, delivery_district), ROLLUP (consolidated_categories)
