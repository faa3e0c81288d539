-- uses: category_daily sub_category_daily
SELECT
    order_date, category, sub_category, COLUMNS('^delivery_'),
    sum(total_orders_delivered)::BIGINT AS total_orders_delivered
FROM sub_category_daily
GROUP BY ALL
UNION
SELECT order_date, category, 'ALL', COLUMNS('^delivery_'), sum(total_orders_delivered)::BIGINT
FROM category_daily
GROUP BY ALL
