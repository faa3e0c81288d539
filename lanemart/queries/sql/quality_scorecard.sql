-- uses: quality_report
SELECT
    date_trunc('month', ord_date)::DATE AS month_start,
    seller_np,
    rule_name,
    sum(found)::BIGINT AS defects,
    sum(if(rule_name LIKE 'null_cans%', total_canceled_orders, total_orders))::BIGINT AS checked_lines,
    defects / nullif(checked_lines, 0) AS defect_rate,
    sum(defects) OVER network / nullif(sum(checked_lines) OVER network, 0) AS network_rate,
    rank() OVER (network ORDER BY defects DESC)::INTEGER AS defect_rank
FROM (UNPIVOT quality_report ON COLUMNS('^null_') INTO NAME rule_name VALUE found)
GROUP BY month_start, seller_np, rule_name
WINDOW network AS (PARTITION BY month_start, rule_name)
