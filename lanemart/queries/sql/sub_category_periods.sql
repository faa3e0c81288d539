-- uses: sub_category_daily growth_periods
-- The mart rows of named sub-categories, once for each of the two latest month periods they lie in.
SELECT
    delivery_state,
    delivery_district,
    sub_category,
    if(period = 'current_mtd', total_orders_delivered, 0) AS current_orders,
    if(period = 'prev_mtd', total_orders_delivered, 0) AS previous_orders
FROM sub_category_daily
JOIN growth_periods ON order_date BETWEEN first_day AND last_day
WHERE is_latest AND period LIKE '%mtd' AND lower(sub_category) NOT IN ('', 'undefined')
