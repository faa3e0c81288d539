-- uses: order_lines source_freshness production_rows staging_rows
WITH touched AS (
    SELECT DISTINCT feed, order_date
    FROM order_lines
    WHERE outcome = 'kept' AND landed_at < TIMESTAMP '2024-07-01' IS NOT TRUE
), totals AS (
    SELECT
        table_name,
        period_start,
        count(*) AS row_count,
        sum(orders)::BIGINT AS total_orders,
        sum(items) AS total_items
    FROM (FROM production_rows UNION ALL FROM staging_rows)
    GROUP BY ALL
), fresh_at_first AS (
    SELECT DISTINCT feed
    FROM order_lines
    WHERE date_trunc('month', order_date) = DATE '2024-06-01' AND landed_at < TIMESTAMP '2024-07-01'
)
SELECT totals.*, CASE WHEN regexp_matches(table_name, '_(fact|daily)$') THEN feed IS NOT NULL END AS rebuilt
FROM totals
LEFT JOIN touched
    ON order_date = period_start
    AND feed = coalesce(nullif(regexp_extract(table_name, '^(b2b|voucher|logistics)'), ''), 'b2c')
WHERE (SELECT bool_and(is_fresh) FROM source_freshness) AND (SELECT count(*) FROM fresh_at_first) = 4
