-- uses: district_monthly
SELECT
    domain_name,
    make_date(order_year, order_month, 1)::VARCHAR AS month_text,
    sum(total_orders_delivered)::BIGINT AS transactions
FROM district_monthly
GROUP BY ALL
