-- Every logistics line, cleaned, with the outcome of the exclusion rules.
WITH cleaned AS (
    SELECT
        * REPLACE (
            CASE WHEN regexp_full_match(f_agent_assigned_at_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                    AND f_agent_assigned_at_date >= '0001'
                THEN try_strptime(f_agent_assigned_at_date, '%Y-%m-%dT%H:%M:%S')
            END AS f_agent_assigned_at_date,
            if(bpp_id = 'lsp.zolvik.example', 'P2P', shipment_type) AS shipment_type,
            coalesce(try_cast(regexp_extract(pick_up_pincode, '^\d+$') AS BIGINT), -1)::VARCHAR AS pick_up_pincode,
            coalesce(try_cast(regexp_extract(delivery_pincode, '^\d+$') AS BIGINT), -1)::VARCHAR AS delivery_pincode,
            coalesce(nullif(network_retail_order_category, ''), 'Undefined') AS network_retail_order_category
        ),
        order_created_at::DATE AS order_date,
        CASE upper(latest_order_status)
            WHEN 'COMPLETED' THEN 'Delivered' WHEN 'CANCELLED' THEN 'Cancelled' ELSE 'In Process'
        END AS logistics_status
    FROM logistics_lines
)
SELECT
    *,
    CASE
        WHEN order_date IS NULL THEN 'no_day'
        WHEN order_date < DATE '2023-11-01' THEN 'before_start'
        WHEN bap_id IS NULL OR bpp_id IS NULL THEN 'no_app'
        WHEN regexp_matches(lower(bpp_id), 'test|preprod')
            OR regexp_matches(lower(bap_id), 'test|demoproject') THEN 'test_traffic'
        WHEN on_confirm_sync_response = 'NACK' OR on_confirm_error_code IN ('65001', '66001') THEN 'rejected'
        WHEN logistics_status = 'Cancelled' AND shipment_type = 'P2P'
            AND f_agent_assigned_at_date IS NULL AND order_date >= DATE '2024-05-01' THEN 'unassigned_cancel'
        ELSE 'kept'
    END AS outcome
FROM cleaned
