-- uses: retail_lines delivery_places
-- Business and voucher lines collapsed to one located row per feed, day and order.
WITH collapsed AS (
    SELECT
        feed,
        order_date,
        network_order_id,
        max(seller_np) AS seller_np,
        sum(items)::DOUBLE AS total_items,
        max(if(trim(domain, white_space) = code, label, 'Others')) AS domain,
        max(provider_key) AS provider_key,
        max(status) AS order_status,
        trim(max(open_delivery_pincode), white_space) AS delivery_pincode
    FROM retail_lines
    JOIN (VALUES ('b2b', 'NET:RET10', 'B2B'), ('voucher', 'NET:FIS10', 'Retail_Voucher'))
        AS trades (feed, code, label) USING (feed)
    WHERE outcome = 'kept'
    GROUP BY feed, order_date, network_order_id, white_space
)
SELECT * FROM collapsed LEFT JOIN delivery_places USING (delivery_pincode)
