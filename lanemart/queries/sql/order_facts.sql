-- uses: b2c_fact whole_orders logistics_fact
-- The rows of all four order facts. A shipment's pick-up pincode stands as its seller pincode.
SELECT 'b2c' AS feed, * FROM b2c_fact
UNION ALL BY NAME
SELECT * FROM whole_orders
UNION ALL BY NAME
SELECT 'logistics' AS feed, *, pick_up_pincode AS seller_pincode FROM logistics_fact
