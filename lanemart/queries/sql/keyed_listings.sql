-- The dated listings of known sellers, under the provider key that their orders carry.
SELECT
    *,
    ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS white_space,
    lower(trim(seller_app, white_space)) || '-' || lower(trim(provider_id, white_space)) AS provider_key
FROM seller_listings
WHERE listing_date IS NOT NULL AND provider_key IS NOT NULL
