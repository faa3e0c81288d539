-- uses: b2c_fact
SELECT DISTINCT consolidated_categories AS category, sub_category FROM b2c_fact
