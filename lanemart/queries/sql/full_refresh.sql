-- uses: source_freshness postal_load b2c_fact b2b_fact voucher_fact logistics_fact seller_roster
-- uses: district_daily b2b_district_daily voucher_district_daily logistics_district_daily district_monthly
-- uses: dim_dates dim_districts monthly_sellers logistics_providers monthly_logistics_providers
-- uses: category_daily sub_category_daily logistics_category_daily category_penetration dim_categories
-- uses: district_growth sub_category_growth seller_concentration
WITH totals (table_name, staging_only, row_count, orders) AS (
    SELECT 'postal_load', FALSE, count(*), NULL FROM postal_load
    UNION ALL SELECT 'b2c_fact', FALSE, count(*), NULL FROM b2c_fact
    UNION ALL SELECT 'b2b_fact', FALSE, count(*), NULL FROM b2b_fact
    UNION ALL SELECT 'voucher_fact', FALSE, count(*), NULL FROM voucher_fact
    UNION ALL SELECT 'logistics_fact', FALSE, count(*), NULL FROM logistics_fact
    UNION ALL SELECT 'seller_roster', FALSE, count(*), NULL FROM seller_roster
    UNION ALL SELECT 'district_daily', FALSE, count(*), sum(total_orders_delivered) FROM district_daily
    UNION ALL SELECT 'b2b_district_daily', FALSE, count(*), sum(total_orders_delivered) FROM b2b_district_daily
    UNION ALL SELECT 'voucher_district_daily', FALSE, count(*), sum(total_orders_delivered) FROM voucher_district_daily
    UNION ALL SELECT 'logistics_district_daily', FALSE, count(*), sum(total_orders_delivered) FROM logistics_district_daily
    UNION ALL SELECT 'district_monthly', FALSE, count(*), sum(total_orders_delivered) FROM district_monthly
    UNION ALL SELECT 'dim_dates', FALSE, count(*), NULL FROM dim_dates
    UNION ALL SELECT 'dim_districts', FALSE, count(*), NULL FROM dim_districts
    UNION ALL SELECT 'monthly_sellers', FALSE, count(*), NULL FROM monthly_sellers
    UNION ALL SELECT 'logistics_providers', FALSE, count(*), NULL FROM logistics_providers
    UNION ALL SELECT 'monthly_logistics_providers', FALSE, count(*), NULL FROM monthly_logistics_providers
    UNION ALL SELECT 'category_daily', TRUE, count(*), sum(total_orders_delivered) FROM category_daily
    UNION ALL SELECT 'sub_category_daily', TRUE, count(*), sum(total_orders_delivered) FROM sub_category_daily
    UNION ALL SELECT 'logistics_category_daily', TRUE, count(*), sum(total_orders_delivered) FROM logistics_category_daily
    UNION ALL SELECT 'category_penetration', TRUE, count(*), sum(total_orders_delivered) FROM category_penetration
    UNION ALL SELECT 'dim_categories', TRUE, count(*), NULL FROM dim_categories
    UNION ALL SELECT 'district_growth', TRUE, count(*), NULL FROM district_growth
    UNION ALL SELECT 'sub_category_growth', TRUE, count(*), NULL FROM sub_category_growth
    UNION ALL SELECT 'seller_concentration', TRUE, count(*), NULL FROM seller_concentration
)
SELECT table_name, staging_only, row_count, orders::BIGINT AS total_orders
FROM totals
WHERE (SELECT bool_and(is_fresh) FROM source_freshness)
