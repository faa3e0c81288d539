-- uses: b2c_fact
SELECT DISTINCT
    provider_key, order_date, consolidated_categories AS category, sub_category,
    COLUMNS('^seller_(district|state)')
FROM b2c_fact
