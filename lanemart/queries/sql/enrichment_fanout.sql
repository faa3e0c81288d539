-- uses: order_facts
WITH multiplied AS (
    SELECT feed, order_date, row_id, count(*) AS copies
    FROM (SELECT *, row_number() OVER () AS row_id FROM order_facts)
    LEFT JOIN postal_codes AS buyer ON buyer.pincode = delivery_pincode
    LEFT JOIN postal_codes AS seller ON seller.pincode = seller_pincode
    GROUP BY ALL
)
SELECT
    feed,
    order_date,
    count(*) AS rows_in,
    sum(copies)::BIGINT AS rows_out,
    count(*) FILTER (copies > 1) AS affected_rows,
    rows_in = rows_out AS rows_match
FROM multiplied
GROUP BY feed, order_date
