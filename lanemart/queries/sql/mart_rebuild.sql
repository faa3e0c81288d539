-- uses: district_daily b2b_district_daily voucher_district_daily logistics_district_daily district_monthly
-- uses: dim_dates dim_districts logistics_providers monthly_logistics_providers
WITH stored AS (
    SELECT 'district_daily' AS table_name, * FROM district_daily
    UNION ALL BY NAME SELECT 'b2b_district_daily' AS table_name, * FROM b2b_district_daily
    UNION ALL BY NAME SELECT 'voucher_district_daily' AS table_name, * FROM voucher_district_daily
    UNION ALL BY NAME SELECT 'logistics_district_daily' AS table_name, * FROM logistics_district_daily
    UNION ALL BY NAME SELECT 'district_monthly' AS table_name, * FROM district_monthly
    UNION ALL BY NAME SELECT 'dim_dates' AS table_name, * FROM dim_dates
    UNION ALL BY NAME SELECT 'dim_districts' AS table_name, * FROM dim_districts
    UNION ALL BY NAME SELECT 'logistics_providers' AS table_name, * FROM logistics_providers
    UNION ALL BY NAME SELECT 'monthly_logistics_providers' AS table_name, * FROM monthly_logistics_providers
)
SELECT
    table_name,
    coalesce(date_trunc('month', order_date)::DATE, make_date(order_year, order_month, 1)) AS month_start,
    count(*) AS row_count,
    sum(total_orders_delivered)::BIGINT AS total_orders
FROM stored
GROUP BY ALL
