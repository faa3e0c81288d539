-- uses: source_freshness production_rows stream_quality_report
-- with: order_date < DATE '2023-11-01' => order_date < DATE '2023-10-01'
-- with: seller_np = 'staging.gateway.example' => seller_np IN ('staging.gateway.example', 'seller.oskreno.example')
SELECT
    table_name,
    date_trunc('month', period_start)::DATE AS month_start,
    count(*) AS row_count,
    sum(orders)::BIGINT AS total_orders
FROM (
    SELECT table_name, period_start, orders FROM production_rows
    UNION ALL
    SELECT 'quality_report', ord_date, total_orders FROM stream_quality_report WHERE ord_date = DATE '2024-07-28'
)
WHERE (SELECT bool_and(is_fresh) FROM source_freshness)
GROUP BY ALL
