-- uses: category_daily sub_category_daily logistics_category_daily category_penetration
-- uses: dim_categories district_growth sub_category_growth seller_concentration
-- The period, orders and items of every row in the tables of the staging profile alone.
FROM (
    SELECT 'category_daily', order_date, total_orders_delivered, total_items FROM category_daily
    UNION ALL SELECT 'sub_category_daily', order_date, total_orders_delivered, total_items FROM sub_category_daily
    UNION ALL SELECT 'logistics_category_daily', order_date, total_orders_delivered, total_items FROM logistics_category_daily
    UNION ALL SELECT 'category_penetration', order_date, total_orders_delivered, NULL FROM category_penetration
    UNION ALL SELECT 'dim_categories', NULL, NULL, NULL FROM dim_categories
    UNION ALL SELECT 'district_growth', NULL, current_mtd_demand, NULL FROM district_growth
    UNION ALL SELECT 'sub_category_growth', NULL, current_mtd_demand, NULL FROM sub_category_growth
    UNION ALL SELECT 'seller_concentration', NULL, NULL, NULL FROM seller_concentration
) AS stored (table_name, period_start, orders, items)
