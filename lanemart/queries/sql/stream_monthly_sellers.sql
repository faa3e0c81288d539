-- uses: seller_roster
SELECT
    provider_key,
    COLUMNS('^seller_'),
    year(order_date)::INTEGER AS order_year,
    month(order_date)::INTEGER AS order_month,
    min(order_date) AS first_listed,
    max(order_date) AS last_listed
FROM seller_roster
GROUP BY ALL
