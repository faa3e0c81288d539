-- uses: b2c_fact district_daily category_daily sub_category_daily district_monthly
WITH mart_rows AS (
    SELECT 'district_daily' AS table_name, * FROM district_daily
    UNION ALL BY NAME
    SELECT 'category_daily' AS table_name, * FROM category_daily
    UNION ALL BY NAME
    SELECT 'sub_category_daily' AS table_name, * FROM sub_category_daily
    UNION ALL BY NAME
    SELECT 'district_monthly' AS table_name, make_date(order_year, order_month, 1) AS order_date, *
    FROM district_monthly
    WHERE sub_domain = 'B2C'
), marts AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start,
        table_name,
        sum(total_orders_delivered)::BIGINT AS mart_orders,
        sum(total_items) AS mart_items
    FROM mart_rows
    GROUP BY ALL
), fact AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start,
        count(DISTINCT order_date || network_order_id) AS fact_orders,
        sum(total_items) AS fact_items
    FROM b2c_fact
    GROUP BY ALL
)
SELECT month_start, table_name, fact_orders, fact_items, mart_orders, mart_items, mart_orders - fact_orders AS overcount
FROM fact
JOIN marts USING (month_start)
