-- uses: voucher_fact
SELECT
    order_date, COLUMNS('^delivery_(district|state)'),
    count(network_order_id) AS total_orders_delivered,
    sum(total_items) AS total_items
FROM voucher_fact
GROUP BY ALL
