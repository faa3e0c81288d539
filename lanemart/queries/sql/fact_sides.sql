-- uses: order_facts
-- Each fact row once for every side on which it has a pincode.
SELECT
    feed, 'delivery' AS side, order_date, delivery_pincode AS pincode,
    delivery_district AS district, delivery_state AS state, delivery_state_code AS state_code
FROM order_facts
UNION ALL
SELECT feed, 'seller', order_date, seller_pincode, seller_district, seller_state, seller_state_code
FROM order_facts
WHERE feed IN ('b2c', 'logistics')
