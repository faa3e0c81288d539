-- uses: order_lines
SELECT
    feed, app, outcome,
    count(*) AS line_count,
    line_count / sum(line_count) OVER (PARTITION BY feed, app) AS line_share
FROM order_lines
GROUP BY feed, app, outcome
