-- uses: order_lines order_facts seller_roster
WITH source AS (
    SELECT feed, order_date, count(*) AS source_lines
    FROM order_lines
    WHERE order_date >= DATE '2023-11-01'
    GROUP BY ALL
), staged AS (
    SELECT feed, order_date, count(*) AS fact_rows FROM order_facts GROUP BY ALL
)
SELECT source.*, coalesce(fact_rows, 0) AS staged_rows FROM source LEFT JOIN staged USING (feed, order_date)
UNION ALL
SELECT 'catalog', order_date, count(*), count(*) FROM seller_roster GROUP BY order_date
