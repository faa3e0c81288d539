-- uses: consumer_lines delivery_places seller_places
WITH versions AS (
    SELECT TRUE AS is_final, * FROM consumer_lines
    UNION ALL
    SELECT FALSE, * FROM consumer_lines WHERE landed_at < TIMESTAMP '2024-07-01'
), collapsed AS (
    SELECT
        is_final, order_date, network_order_id,
        sum(items)::DOUBLE AS items,
        trim(max(open_seller_pincode), white_space) AS seller_pincode,
        trim(max(open_delivery_pincode), white_space) AS delivery_pincode
    FROM versions
    WHERE order_date < DATE '2024-07-01'
    GROUP BY is_final, order_date, network_order_id, sub_category, white_space
), units AS (
    SELECT is_final, order_date, network_order_id, COLUMNS('_(district|state)'), sum(items) AS items
    FROM collapsed
    LEFT JOIN delivery_places USING (delivery_pincode)
    LEFT JOIN seller_places USING (seller_pincode)
    GROUP BY ALL
)
SELECT
    order_date,
    delivery_state_code,
    delivery_district,
    count(network_order_id) FILTER (NOT is_final) AS published_orders,
    count(network_order_id) FILTER (is_final) AS final_orders,
    sum(if(is_final, 0, items)) AS published_items,
    sum(if(is_final, items, 0)) AS final_items,
    CASE WHEN bool_and(is_final) THEN 'added' WHEN bool_or(is_final) THEN 'changed' ELSE 'removed' END AS change_type
FROM units
GROUP BY order_date, delivery_state_code, delivery_district
HAVING published_orders <> final_orders OR published_items <> final_items
