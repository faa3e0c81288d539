-- uses: b2c_fact
WITH orders AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, consolidated_categories AS category, *
    FROM b2c_fact
), totals AS (
    SELECT month_start, category, count(DISTINCT network_order_id) AS order_count FROM orders GROUP BY ALL
), providers AS (
    SELECT
        month_start, category, provider_key,
        count(DISTINCT network_order_id) AS size,
        sum(size) OVER (PARTITION BY month_start, category ORDER BY size DESC) AS running
    FROM orders
    GROUP BY month_start, category, provider_key
)
SELECT
    month_start,
    category,
    order_count,
    count(provider_key) AS provider_count,
    count(*) FILTER (5 * running <= 4 * order_count) AS top_providers,
    coalesce(100 * top_providers / nullif(provider_count, 0), 0) AS percentage_of_providers_meeting_80p
FROM providers
JOIN totals USING (month_start, category)
GROUP BY month_start, category, order_count
