-- uses: fact_sides postal_load
SELECT
    feed,
    side,
    pincode,
    CASE
        WHEN coalesce(pincode, '') IN ('', '-1') THEN 'missing'
        WHEN pincode IN (SELECT pincode FROM postal_codes) THEN 'conflict'
        WHEN NOT regexp_full_match(pincode, '\d{6}') THEN 'malformed'
        ELSE 'unknown'
    END AS reason,
    count(*) AS fact_rows,
    min(order_date) AS first_day,
    max(order_date) AS last_day
FROM fact_sides
ANTI JOIN postal_load USING (pincode)
GROUP BY feed, side, pincode
