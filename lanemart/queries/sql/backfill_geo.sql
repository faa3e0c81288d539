-- uses: fact_sides postal_corrections
WITH repaired AS (
    SELECT
        feed,
        side,
        order_date,
        [old.district, old.state, old.state_code] AS was,
        CASE WHEN new.pincode IS NULL THEN was ELSE [new.district, new.state, new.state_code] END AS place
    FROM fact_sides AS old
    LEFT JOIN postal_corrections AS new ON new.pincode = if(order_date >= DATE '2024-04-01', old.pincode, NULL)
    WHERE feed <> 'voucher'
)
SELECT
    feed, side, order_date, place[1] AS district, place[2] AS state, place[3] AS state_code,
    count(*) AS fact_rows,
    count(*) FILTER (place IS DISTINCT FROM was) AS changed_rows
FROM repaired
GROUP BY ALL
