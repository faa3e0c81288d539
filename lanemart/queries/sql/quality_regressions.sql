-- uses: quality_report
WITH days AS (UNPIVOT quality_report ON COLUMNS('^null_') INTO NAME rule_name VALUE defects), compared AS (
    SELECT
        today.ord_date, today.seller_np, today.rule_name, today.defects, today.total_orders AS line_count,
        sum(earlier.defects)::BIGINT AS baseline_defects,
        sum(earlier.total_orders)::BIGINT AS baseline_lines
    FROM days AS today
    JOIN days AS earlier
        ON earlier.seller_np IS NOT DISTINCT FROM today.seller_np
        AND earlier.rule_name = today.rule_name
        AND today.ord_date - earlier.ord_date BETWEEN 1 AND 28
    WHERE today.defects >= 3
    GROUP BY ALL
)
SELECT *, defects / line_count - baseline_defects / baseline_lines AS rate_increase
FROM compared
WHERE baseline_lines >= 20
    AND 4 * (defects * baseline_lines - baseline_defects * line_count) >= line_count * baseline_lines
