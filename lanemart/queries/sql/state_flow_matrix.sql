-- uses: district_monthly
WITH flows AS (
    SELECT
        sub_domain, order_year, order_month, seller_state_code, delivery_state_code,
        sum(total_orders_delivered)::BIGINT AS order_count
    FROM district_monthly
    WHERE sub_domain IN ('B2C', 'Logistics_Detail') AND seller_state_code || delivery_state_code IS NOT NULL
    GROUP BY ALL
    HAVING order_count > 0
), ways_back AS (
    SELECT
        sub_domain, order_year, order_month,
        flows.delivery_state_code AS seller_state_code,
        flows.seller_state_code AS delivery_state_code,
        order_count AS orders_back
    FROM flows
)
SELECT
    flows.*,
    order_count / sum(order_count) OVER (PARTITION BY sub_domain, order_year, order_month, seller_state_code)
        AS outbound_share,
    order_count / sum(order_count) OVER (PARTITION BY sub_domain, order_year, order_month, delivery_state_code)
        AS inbound_share,
    order_count - coalesce(orders_back, 0) AS net_orders
FROM flows
NATURAL LEFT JOIN ways_back
