-- uses: retail_lines shipment_lines
-- The day, app, outcome and arrival of every line of the four order feeds.
SELECT feed, order_date, seller_np AS app, outcome, landed_at FROM retail_lines
UNION ALL
SELECT 'logistics', order_date, bpp_id, outcome, landed_at FROM shipment_lines
