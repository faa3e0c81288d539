-- uses: district_growth_by_day growth_periods
SELECT
    * EXCLUDE (as_of, is_latest),
    (SELECT label FROM growth_periods WHERE is_latest AND period = 'current_mtd') AS current_period,
    (SELECT label FROM growth_periods WHERE is_latest AND period = 'prev_mtd') AS prev_period,
    (SELECT label FROM growth_periods WHERE is_latest AND period = 'current_wtd') AS current_wtd_period,
    (SELECT label FROM growth_periods WHERE is_latest AND period = 'prev_wtd') AS prev_wtd_period
FROM district_growth_by_day
WHERE is_latest
