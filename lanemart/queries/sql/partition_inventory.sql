-- uses: order_lines order_facts
-- Every column but file_count, which depends on how the rows were written.
WITH stored AS (
    SELECT feed, 'raw' AS layer, order_date FROM order_lines
    UNION ALL
    SELECT feed, 'processed', order_date FROM order_facts
), layers AS (
    SELECT feed, unnest(['raw', 'processed']) AS layer
    FROM (SELECT unnest(['b2c', 'b2b', 'voucher', 'logistics']) AS feed)
)
SELECT
    feed,
    layer,
    count(DISTINCT order_date) AS day_count,
    count(order_date) AS row_count,
    min(order_date) AS first_day,
    max(order_date) AS last_day
FROM layers
LEFT JOIN stored USING (feed, layer)
GROUP BY ALL
