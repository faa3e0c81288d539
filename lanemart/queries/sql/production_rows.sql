-- uses: postal_load b2c_fact b2b_fact voucher_fact
-- uses: logistics_fact seller_roster district_daily b2b_district_daily
-- uses: voucher_district_daily logistics_district_daily district_monthly dim_dates
-- uses: dim_districts monthly_sellers logistics_providers monthly_logistics_providers
-- The period, orders and items of every row in the tables of the production profile.
FROM (
    SELECT 'postal_load', NULL, NULL, NULL FROM postal_load
    UNION ALL SELECT 'b2c_fact', order_date, NULL, total_items FROM b2c_fact
    UNION ALL SELECT 'b2b_fact', order_date, NULL, total_items FROM b2b_fact
    UNION ALL SELECT 'voucher_fact', order_date, NULL, total_items FROM voucher_fact
    UNION ALL SELECT 'logistics_fact', order_date, NULL, NULL FROM logistics_fact
    UNION ALL SELECT 'seller_roster', order_date, NULL, NULL FROM seller_roster
    UNION ALL SELECT 'district_daily', order_date, total_orders_delivered, total_items FROM district_daily
    UNION ALL SELECT 'b2b_district_daily', order_date, total_orders_delivered, total_items FROM b2b_district_daily
    UNION ALL SELECT 'voucher_district_daily', order_date, total_orders_delivered, total_items FROM voucher_district_daily
    UNION ALL SELECT 'logistics_district_daily', order_date, total_orders_delivered, NULL FROM logistics_district_daily
    UNION ALL SELECT 'district_monthly', make_date(order_year, order_month, 1), total_orders_delivered, NULL FROM district_monthly
    UNION ALL SELECT 'dim_dates', order_date, NULL, NULL FROM dim_dates
    UNION ALL SELECT 'dim_districts', NULL, NULL, NULL FROM dim_districts
    UNION ALL SELECT 'monthly_sellers', make_date(order_year, order_month, 1), NULL, NULL FROM monthly_sellers
    UNION ALL SELECT 'logistics_providers', order_date, NULL, NULL FROM logistics_providers
    UNION ALL SELECT 'monthly_logistics_providers', make_date(order_year, order_month, 1), NULL, NULL FROM monthly_logistics_providers
) AS stored (table_name, period_start, orders, items)
