-- uses: sub_category_periods growth_periods
SELECT
    sub_category,
    sum(current_orders)::BIGINT AS current_mtd_demand,
    sum(previous_orders)::BIGINT AS prev_mtd_demand,
    current_mtd_demand - prev_mtd_demand AS gain,
    coalesce(round((20000 * gain // nullif(prev_mtd_demand, 0) + sign(gain)) // 2 * 0.01), 100)::INTEGER
        AS gain_percent,
    (SELECT replace(label, ' to ', ' - ') FROM growth_periods WHERE is_latest AND period = 'current_mtd')
        AS current_period,
    (SELECT replace(label, ' to ', ' - ') FROM growth_periods WHERE is_latest AND period = 'prev_mtd')
        AS prev_period
FROM sub_category_periods
GROUP BY sub_category
