-- uses: district_growth sub_category_periods
WITH leaders AS (
    SELECT
        delivery_state,
        row_number() OVER (
            PARTITION BY delivery_state
            ORDER BY current_mtd_demand < 500, total_gain_percent DESC, current_mtd_demand DESC, delivery_district
        )::INTEGER AS growth_rank,
        delivery_district,
        current_mtd_demand >= 500 AS meets_threshold,
        current_mtd_demand,
        prev_mtd_demand,
        total_gain_percent
    FROM district_growth
    WHERE delivery_state IS NOT NULL AND delivery_district IS NOT NULL AND prev_mtd_demand > 0
    QUALIFY growth_rank <= 3
), gainers AS (
    SELECT
        delivery_state,
        delivery_district,
        sub_category AS top_sub_category,
        sum(current_orders - previous_orders)::BIGINT AS sub_category_gain
    FROM sub_category_periods
    GROUP BY delivery_state, delivery_district, sub_category
    QUALIFY row_number() OVER (
        PARTITION BY delivery_state, delivery_district ORDER BY sub_category_gain DESC, sub_category
    ) = 1
)
SELECT * FROM leaders LEFT JOIN gainers USING (delivery_state, delivery_district)
