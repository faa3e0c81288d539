-- uses: b2c_fact logistics_fact
WITH ordered AS (
    SELECT network_order_id, min(order_date) AS order_date, list(delivery_pincode) AS ordered_to
    FROM b2c_fact
    GROUP BY ALL
), shipped AS (
    SELECT
        network_retail_order_id AS network_order_id,
        min(order_date) AS shipment_date,
        count(DISTINCT (order_id, transaction_id, bap_id, bpp_id, order_date)) AS shipments,
        bool_or(logistics_status = 'Delivered') AS delivered,
        list(nullif(delivery_pincode, '-1')) AS shipped_to
    FROM logistics_fact
    GROUP BY ALL
)
SELECT
    network_order_id,
    CASE WHEN order_date IS NULL THEN 'no_order' WHEN shipments IS NULL THEN 'no_shipment' ELSE 'matched' END
        AS match_status,
    order_date,
    shipment_date,
    (shipment_date - order_date)::INTEGER AS days_to_ship,
    coalesce(shipments, 0) AS shipment_count,
    coalesce(delivered, FALSE) AS is_delivered,
    list_has_any(ordered_to, shipped_to) AS pincode_agrees
FROM ordered
FULL JOIN shipped USING (network_order_id)
WHERE network_order_id <> ''
