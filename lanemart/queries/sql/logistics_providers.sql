-- uses: logistics_fact
SELECT DISTINCT trim(concat(provider_id, '_', bpp_id), ' ') AS provider_key, order_date, COLUMNS('^seller_')
FROM logistics_fact
