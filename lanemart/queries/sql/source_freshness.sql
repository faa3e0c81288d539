-- uses: order_lines
SELECT feed, DATE '2024-07-01' AS month_start, count(order_date) AS line_count, line_count > 0 AS is_fresh
FROM (SELECT unnest(['b2c', 'b2b', 'voucher', 'logistics']) AS feed)
LEFT JOIN (FROM order_lines WHERE date_trunc('month', order_date) = DATE '2024-07-01') USING (feed)
GROUP BY feed
