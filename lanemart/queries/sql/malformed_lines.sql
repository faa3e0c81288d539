-- uses: retail_lines
SELECT feed, seller_np AS app, network_order_id AS order_id, 'qty' AS field, qty AS value, landed_at
FROM retail_lines
WHERE NOT regexp_full_match(trim(qty, white_space), '[+-]?\d{1,18}(\.\d+)?')
UNION ALL
SELECT feed, seller_np, network_order_id, 'created_at', created_at, landed_at
FROM retail_lines
WHERE created_at IS NOT NULL AND ordered_at IS NULL
UNION ALL
SELECT 'logistics', bpp_id, order_id, 'f_agent_assigned_at_date', f_agent_assigned_at_date AS sent, landed_at
FROM logistics_lines
WHERE sent < '0001'
    OR sent IS DISTINCT FROM strftime(try_strptime(sent, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S')
