-- uses: whole_orders
SELECT order_date, network_order_id, provider_key, total_items, domain, order_status, COLUMNS('^delivery_')
FROM whole_orders
WHERE feed = 'voucher'
