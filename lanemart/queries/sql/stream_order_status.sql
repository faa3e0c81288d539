-- uses: consumer_lines
SELECT
    network_order_id,
    first(status ORDER BY landed_at DESC NULLS LAST, status DESC) AS current_status,
    max(landed_at) AS last_landed_at,
    min(ordered_at) AS ordered_at,
    count(*) AS line_count
FROM consumer_lines
WHERE network_order_id IS NOT NULL
GROUP BY network_order_id
