-- uses: latest_month_orders
WITH sizes AS (
    SELECT provider_key, count(DISTINCT network_order_id) AS provider_orders FROM latest_month_orders GROUP BY ALL
)
SELECT
    *,
    (SELECT sum(other.provider_orders) FROM sizes AS other WHERE other.provider_orders >= own.provider_orders)::BIGINT
        AS running_orders
FROM sizes AS own
