-- uses: consumer_lines delivery_places seller_places
WITH collapsed AS (
    SELECT
        order_date,
        network_order_id,
        sub_category,
        max(seller_np) AS seller_np,
        sum(items)::DOUBLE AS total_items,
        if(bool_or(trim(domain, white_space) = 'nic2004:52110'), 'Retail', 'Others') AS domain,
        max(provider_key) AS provider_key,
        max(status) AS order_status,
        trim(max(open_seller_pincode), white_space) AS seller_pincode,
        trim(max(open_delivery_pincode), white_space) AS delivery_pincode,
        CASE
            WHEN network_order_id IS NULL OR sub_category IS NULL OR count(category) = 0 THEN 'Missing'
            WHEN count(DISTINCT category) > 1 THEN 'Multi Category'
            WHEN count(category) = count(*) THEN max(category)
            ELSE least(max(category), 'Missing') || ',' || greatest(max(category), 'Missing')
        END AS consolidated_categories,
        (network_order_id || sub_category IS NOT NULL AND count(DISTINCT category) > 1)::INTEGER AS multi_category_flag
    FROM consumer_lines
    GROUP BY order_date, network_order_id, sub_category, white_space
)
SELECT *
FROM collapsed
LEFT JOIN delivery_places USING (delivery_pincode)
LEFT JOIN seller_places USING (seller_pincode)
