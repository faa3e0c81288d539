-- uses: district_daily
WITH supplies AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start,
        COLUMNS('_(district|state_code)$'),
        sum(total_orders_delivered)::BIGINT AS order_count
    FROM district_daily
    WHERE COLUMNS('_(district|state_code)$') IS NOT NULL
    GROUP BY ALL
    HAVING order_count > 0
)
SELECT
    month_start,
    delivery_state_code,
    delivery_district,
    row_number() OVER (buyer ORDER BY order_count DESC, seller_state_code, seller_district)::INTEGER AS supplier_rank,
    seller_state_code,
    seller_district,
    order_count,
    order_count / sum(order_count) OVER buyer AS order_share
FROM supplies
WINDOW buyer AS (PARTITION BY month_start, delivery_state_code, delivery_district)
QUALIFY supplier_rank <= 5
