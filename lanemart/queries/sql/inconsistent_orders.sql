-- uses: consumer_lines
SELECT
    network_order_id,
    count(DISTINCT order_date) AS day_count,
    count(DISTINCT provider_key) AS provider_count,
    count(DISTINCT status) AS status_count,
    count(DISTINCT trim(open_delivery_pincode, white_space)) AS pincode_count,
    count(*) AS line_count,
    min(order_date) AS first_day,
    max(order_date) AS last_day
FROM consumer_lines
WHERE network_order_id IS NOT NULL
GROUP BY network_order_id
HAVING greatest(day_count, provider_count, status_count, pincode_count) > 1
