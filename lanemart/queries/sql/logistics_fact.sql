-- uses: shipment_lines delivery_places seller_places
SELECT DISTINCT
    bap_id, bpp_id, provider_id, order_id, transaction_id, item_id, fulfillment_status, order_date,
    domain, f_agent_assigned_at_date, logistics_status, network_retail_order_id, shipment_type,
    pick_up_pincode, delivery_pincode, network_retail_order_category, COLUMNS('^on_confirm_'),
    delivery_places.* EXCLUDE (delivery_pincode),
    seller_places.* EXCLUDE (seller_pincode)
FROM shipment_lines
LEFT JOIN delivery_places USING (delivery_pincode)
LEFT JOIN seller_places ON seller_pincode = pick_up_pincode
WHERE outcome = 'kept'
