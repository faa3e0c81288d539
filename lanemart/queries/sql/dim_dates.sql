-- uses: b2c_fact b2b_fact
SELECT 'b2c' AS feed, order_date FROM b2c_fact
UNION
SELECT 'b2b', order_date FROM b2b_fact
