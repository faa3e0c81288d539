-- uses: b2c_fact
SELECT * FROM b2c_fact WHERE order_date >= (SELECT date_trunc('month', max(order_date)) FROM b2c_fact)
