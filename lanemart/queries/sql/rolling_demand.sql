-- uses: b2c_fact
WITH grid AS (
    SELECT *
    FROM (SELECT DISTINCT delivery_state_code FROM b2c_fact WHERE delivery_state_code IS NOT NULL),
        (SELECT DISTINCT order_date FROM b2c_fact)
)
SELECT
    grid.*,
    count(DISTINCT network_order_id) FILTER (fact.order_date = grid.order_date) AS orders_1d,
    count(DISTINCT fact.order_date || network_order_id) FILTER (fact.order_date > grid.order_date - 7) AS orders_7d,
    count(DISTINCT fact.order_date || network_order_id) AS orders_28d,
    count(DISTINCT provider_key) AS sellers_28d
FROM grid
LEFT JOIN b2c_fact AS fact
    ON fact.delivery_state_code = grid.delivery_state_code
    AND fact.order_date BETWEEN grid.order_date - 27 AND grid.order_date
GROUP BY ALL
