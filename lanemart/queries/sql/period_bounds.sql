-- uses: b2c_fact growth_periods
SELECT period, first_day, last_day, count(DISTINCT order_date) AS order_days
FROM (FROM growth_periods WHERE is_latest)
LEFT JOIN b2c_fact ON order_date BETWEEN first_day AND last_day
GROUP BY ALL
