-- uses: consumer_lines
SELECT
    order_date,
    network_order_id,
    sub_category,
    string_agg(coalesce(category, 'Missing'), ',' ORDER BY coalesce(category, 'Missing')) AS categories,
    count(category) AS category_count
FROM (SELECT DISTINCT order_date, network_order_id, sub_category, category FROM consumer_lines)
WHERE network_order_id || sub_category IS NOT NULL
GROUP BY ALL
