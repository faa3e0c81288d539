-- uses: seller_places
SELECT
    concat(seller_app, '__', provider_id) AS provider_key,
    listing_date AS order_date,
    category,
    sub_category,
    seller_places.* EXCLUDE (seller_pincode)
FROM seller_listings
LEFT JOIN seller_places ON seller_pincode = pincode
WHERE listing_date >= DATE '2023-11-01'
