-- uses: logistics_providers
SELECT DISTINCT
    provider_key,
    COLUMNS('^seller_'),
    year(order_date)::INTEGER AS order_year,
    month(order_date)::INTEGER AS order_month
FROM logistics_providers
