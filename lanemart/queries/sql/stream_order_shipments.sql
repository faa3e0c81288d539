-- uses: consumer_lines shipment_lines
WITH orders AS (
    SELECT DISTINCT network_order_id, ordered_at FROM consumer_lines WHERE network_order_id <> ''
), bookings AS (
    SELECT DISTINCT network_retail_order_id, order_id AS shipment_id, bpp_id, order_created_at AS booked_at
    FROM shipment_lines
    WHERE outcome = 'kept'
)
SELECT
    orders.*, shipment_id, bpp_id, booked_at,
    (epoch_us(booked_at) - epoch_us(ordered_at)) // 1000000 AS wait_seconds
FROM orders
LEFT JOIN bookings
    ON network_retail_order_id = network_order_id
    AND booked_at BETWEEN ordered_at AND ordered_at + INTERVAL 24 HOUR
