-- uses: b2b_fact
SELECT
    order_date, COLUMNS('^delivery_(district|state)'),
    count(network_order_id) AS total_orders_delivered,
    sum(total_items) AS total_items
FROM b2b_fact
GROUP BY ALL
