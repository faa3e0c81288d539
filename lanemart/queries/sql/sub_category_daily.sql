-- uses: b2c_fact
SELECT
    order_date, consolidated_categories AS category, sub_category,
    delivery_district, max(u.delivery_state) AS delivery_state, delivery_state_code,
    seller_district, max(u.seller_state) AS seller_state, seller_state_code,
    count(DISTINCT network_order_id) AS total_orders_delivered,
    count(DISTINCT delivery_pincode) AS pincode_count,
    sum(total_items) AS total_items,
    count(*) FILTER (u.delivery_state = u.seller_state) AS intrastate_orders,
    count(*) FILTER (u.delivery_state <> u.seller_state) AS interstate_orders,
    count(*) FILTER (delivery_district = seller_district) AS intradistrict_orders,
    count(*) FILTER (delivery_district <> seller_district) AS interdistrict_orders,
    coalesce((20000 * intrastate_orders // nullif(total_orders_delivered, 0) + 1) // 2, 0) / 100
        AS intrastate_orders_percentage,
    coalesce((20000 * intradistrict_orders // nullif(total_orders_delivered, 0) + 1) // 2, 0) / 100
        AS intradistrict_orders_percentage
FROM b2c_fact AS u
GROUP BY order_date, category, sub_category, delivery_district, delivery_state_code, seller_district, seller_state_code
