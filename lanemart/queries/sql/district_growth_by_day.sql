-- uses: district_daily growth_periods
-- The district growth figures as of every order day.
SELECT
    as_of,
    is_latest,
    delivery_state,
    delivery_district,
    sum(if(period = 'current_mtd', total_orders_delivered, 0))::BIGINT AS current_mtd_demand,
    sum(if(period = 'current_mtd', intrastate_orders, 0))::BIGINT AS current_mtd_intrastate,
    sum(if(period = 'current_mtd', intradistrict_orders, 0))::BIGINT AS current_mtd_intradistrict,
    sum(if(period = 'prev_mtd', total_orders_delivered, 0))::BIGINT AS prev_mtd_demand,
    sum(if(period = 'prev_mtd', intrastate_orders, 0))::BIGINT AS prev_mtd_intrastate,
    sum(if(period = 'prev_mtd', intradistrict_orders, 0))::BIGINT AS prev_mtd_intradistrict,
    sum(if(period = 'current_wtd', total_orders_delivered, 0))::BIGINT AS current_wtd_demand,
    sum(if(period = 'current_wtd', intrastate_orders, 0))::BIGINT AS current_wtd_intrastate,
    sum(if(period = 'current_wtd', intradistrict_orders, 0))::BIGINT AS current_wtd_intradistrict,
    sum(if(period = 'prev_wtd', total_orders_delivered, 0))::BIGINT AS prev_wtd_demand,
    sum(if(period = 'prev_wtd', intrastate_orders, 0))::BIGINT AS prev_wtd_intrastate,
    sum(if(period = 'prev_wtd', intradistrict_orders, 0))::BIGINT AS prev_wtd_intradistrict,
    current_mtd_demand - prev_mtd_demand AS total_gain,
    current_mtd_intrastate - prev_mtd_intrastate AS intrastate_gain,
    current_mtd_intradistrict - prev_mtd_intradistrict AS intradistrict_gain,
    current_wtd_demand - prev_wtd_demand AS wtd_total_gain,
    current_wtd_intrastate - prev_wtd_intrastate AS wtd_intrastate_gain,
    current_wtd_intradistrict - prev_wtd_intradistrict AS wtd_intradistrict_gain,
    coalesce((20000 * total_gain // nullif(prev_mtd_demand, 0) + sign(total_gain)) // 2 / 100, 100)
        AS total_gain_percent,
    coalesce((20000 * intrastate_gain // nullif(prev_mtd_intrastate, 0) + sign(intrastate_gain)) // 2 / 100, 100)
        AS intrastate_gain_percent,
    coalesce((20000 * intradistrict_gain // nullif(prev_mtd_intradistrict, 0) + sign(intradistrict_gain)) // 2 / 100, 100)
        AS intradistrict_gain_percent,
    coalesce((20000 * wtd_total_gain // nullif(prev_wtd_demand, 0) + sign(wtd_total_gain)) // 2 / 100, 100)
        AS wtd_total_gain_percent,
    coalesce((20000 * wtd_intrastate_gain // nullif(prev_wtd_intrastate, 0) + sign(wtd_intrastate_gain)) // 2 / 100, 100)
        AS wtd_intrastate_gain_percent,
    coalesce((20000 * wtd_intradistrict_gain // nullif(prev_wtd_intradistrict, 0) + sign(wtd_intradistrict_gain)) // 2 / 100, 100)
        AS wtd_intradistrict_gain_percent
FROM district_daily
JOIN growth_periods ON order_date BETWEEN first_day AND last_day
GROUP BY as_of, is_latest, delivery_state, delivery_district
