-- uses: consumer_lines district_daily
SELECT
    *,
    order_date IN (SELECT order_date FROM consumer_lines WHERE landed_at < TIMESTAMP '2024-07-01' IS NOT TRUE)
        AS refreshed
FROM district_daily
