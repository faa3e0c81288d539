-- uses: consumer_lines
SELECT
    date_trunc('hour', ordered_at) AS window_start,
    seller_np,
    count(DISTINCT network_order_id) FILTER (timely) AS order_count,
    count(*) FILTER (timely) AS line_count,
    count(*) FILTER (timely IS NOT TRUE) AS late_lines
FROM (SELECT *, landed_at <= ordered_at + INTERVAL 24 HOUR AS timely FROM consumer_lines)
GROUP BY ALL
