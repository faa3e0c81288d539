-- uses: b2c_fact keyed_listings
SELECT
    provider_key,
    CASE WHEN count(order_date) = 0 THEN 'never_sold' WHEN count(listing_date) = 0 THEN 'unlisted' ELSE 'selling' END
        AS seller_status,
    min(listing_date) AS first_listed,
    max(listing_date) AS last_listed,
    min(order_date) AS first_order,
    max(order_date) AS last_order,
    count(DISTINCT order_date || network_order_id) AS order_count,
    (first_order - first_listed)::INTEGER AS days_to_first_order
FROM (FROM b2c_fact UNION ALL BY NAME FROM keyed_listings)
WHERE provider_key IS NOT NULL
GROUP BY provider_key
