-- uses: retail_lines shipment_lines
WITH fact_rows AS (
    SELECT feed, min(landed_at) AS first_landed
    FROM retail_lines
    WHERE outcome = 'kept'
    GROUP BY feed, order_date, network_order_id, sub_category
    UNION ALL
    SELECT 'logistics', first_landed
    FROM (
        SELECT * EXCLUDE (landed_at, order_created_at, latest_order_status), min(landed_at) AS first_landed
        FROM shipment_lines
        WHERE outcome = 'kept'
        GROUP BY ALL
    )
), runs AS (
    SELECT *, unnest(['b2c', 'b2b', 'voucher', 'logistics']) AS feed
    FROM (VALUES (TIMESTAMP '2024-07-01 00:00:00', FALSE), (TIMESTAMP '2024-08-01 06:00:00', TRUE))
        AS run (run_at, sees_all)
)
SELECT
    run_at,
    feed || '_fact' AS table_name,
    3 AS major, 8 AS minor, 0 AS minor_minor,
    'First Deployment' AS note,
    count(fact_rows.feed) FILTER (sees_all OR first_landed < run_at) AS row_count
FROM runs
LEFT JOIN fact_rows USING (feed)
GROUP BY run_at, table_name
