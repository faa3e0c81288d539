-- uses: order_lines
WITH volumes AS (
    SELECT feed, app, order_date, count(*) AS lines
    FROM order_lines
    WHERE order_date >= DATE '2023-11-01' AND app IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT feed, app, order_date, coalesce(lines, 0) AS line_count
    FROM (SELECT feed, app, min(order_date) AS first_day FROM volumes GROUP BY ALL)
    JOIN (SELECT DISTINCT feed, order_date FROM volumes) USING (feed)
    LEFT JOIN volumes USING (feed, app, order_date)
    WHERE order_date >= first_day
)
SELECT
    *,
    CASE WHEN count(*) OVER before = 14 THEN median(line_count) OVER before END AS baseline,
    CASE
        WHEN coalesce(baseline, 0) < 5 THEN 'unrated'
        WHEN 4 * line_count < baseline THEN 'drop'
        WHEN line_count > 3 * baseline THEN 'spike'
        ELSE 'normal'
    END AS verdict
FROM series
WINDOW before AS (PARTITION BY feed, app ORDER BY order_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
