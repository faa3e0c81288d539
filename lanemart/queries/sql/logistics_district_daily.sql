-- uses: logistics_fact
WITH units AS (
    SELECT
        order_date, [order_id, transaction_id, bap_id, bpp_id] AS shipment,
        COLUMNS('^(delivery|seller)_(district|state)'),
        count(DISTINCT delivery_pincode) AS pincodes
    FROM logistics_fact
    GROUP BY ALL
)
SELECT
    order_date,
    delivery_district, max(u.delivery_state) AS delivery_state, delivery_state_code,
    seller_district, max(u.seller_state) AS seller_state, seller_state_code,
    count(DISTINCT shipment) AS total_orders_delivered,
    sum(pincodes)::BIGINT AS pincode_count,
    count(*) FILTER (u.delivery_state = u.seller_state) AS intrastate_orders,
    count(*) FILTER (u.delivery_state <> u.seller_state) AS interstate_orders,
    count(*) FILTER (delivery_district = seller_district) AS intradistrict_orders,
    (20000 * intrastate_orders // total_orders_delivered + 1) // 2 / 100 AS intrastate_orders_percentage,
    (20000 * intradistrict_orders // total_orders_delivered + 1) // 2 / 100 AS intradistrict_orders_percentage
FROM units AS u
GROUP BY order_date, delivery_district, delivery_state_code, seller_district, seller_state_code
