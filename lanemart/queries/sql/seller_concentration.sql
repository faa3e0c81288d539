-- uses: latest_month_orders provider_running_orders
WITH month AS (
    SELECT
        strftime(min(order_date), '%b %d, %Y - ') || strftime(max(order_date), '%b %d, %Y') AS current_period,
        count(DISTINCT network_order_id) AS orders
    FROM latest_month_orders
)
SELECT
    current_period,
    coalesce(100 * count(*) FILTER (5 * running_orders <= 4 * orders) / nullif(count(provider_key), 0), 0)
        AS percentage_of_providers_meeting_80p
FROM provider_running_orders, month
GROUP BY current_period
