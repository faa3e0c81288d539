-- uses: district_growth_by_day
SELECT as_of, delivery_state, delivery_district, COLUMNS('_demand$'), COLUMNS('total_gain_percent$')
FROM district_growth_by_day
