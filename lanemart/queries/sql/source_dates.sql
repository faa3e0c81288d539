-- uses: order_lines
SELECT feed, order_date, count(*) AS line_count
FROM (SELECT feed, order_date FROM order_lines UNION ALL SELECT 'catalog', listing_date FROM seller_listings)
WHERE order_date >= DATE '2023-11-01'
GROUP BY ALL
