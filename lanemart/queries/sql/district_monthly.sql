-- uses: district_daily b2b_district_daily voucher_district_daily logistics_district_daily
WITH one_sided AS (
    SELECT 'B2B' AS sub_domain, * FROM b2b_district_daily
    UNION ALL
    SELECT 'Voucher', * FROM voucher_district_daily
), days AS (
    SELECT 'B2C' AS sub_domain, * FROM district_daily
    UNION ALL BY NAME
    SELECT 'Logistics_Detail' AS sub_domain, * FROM logistics_district_daily
    UNION ALL BY NAME
    SELECT
        *, 'Missing' AS seller_district, 'Missing' AS seller_state, 'Missing' AS seller_state_code,
        0 AS intrastate_orders, 0 AS intradistrict_orders
    FROM one_sided
)
SELECT
    if(sub_domain = 'Logistics_Detail', 'Logistics', 'Retail') AS domain_name,
    sub_domain,
    year(order_date)::INTEGER AS order_year,
    month(order_date)::INTEGER AS order_month,
    COLUMNS('^(delivery|seller)_(district|state)'),
    sum(COLUMNS(['total_orders_delivered', 'intrastate_orders', 'intradistrict_orders']))::BIGINT
FROM days
GROUP BY ALL
