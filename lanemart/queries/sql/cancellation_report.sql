-- uses: consumer_lines
WITH lines AS (
    SELECT
        *,
        lower(status) = 'cancelled' AS cancelled,
        CASE WHEN regexp_full_match(cancelled_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
            THEN date_diff('second', ordered_at, try_strptime(cancelled_at, '%Y-%m-%dT%H:%M:%S')) END AS seconds
    FROM consumer_lines
    WHERE network_order_id IS NOT NULL
), orders AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start,
        max(seller_np) AS seller_np,
        bool_or(cancelled) AS is_cancelled,
        coalesce(min(nullif(trim(cancellation_code, white_space), '')) FILTER (cancelled), 'Missing') AS reason,
        min(seconds) FILTER (cancelled AND seconds >= 0) AS delay
    FROM lines
    GROUP BY order_date, network_order_id
)
SELECT
    month_start, seller_np, reason,
    count(*) AS cancelled_orders,
    app_orders,
    cancelled_orders / app_orders AS cancel_rate,
    median(delay) AS median_delay_seconds
FROM (SELECT *, count(*) OVER (PARTITION BY month_start, seller_np) AS app_orders FROM orders)
WHERE is_cancelled
GROUP BY month_start, seller_np, reason, app_orders
