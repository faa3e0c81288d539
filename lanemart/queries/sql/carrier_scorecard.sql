-- uses: logistics_fact
WITH lines AS (
    SELECT
        *,
        (order_id, transaction_id, bap_id, bpp_id, order_date) AS shipment,
        min(list_position(['Delivered', 'Cancelled', 'In Process'], logistics_status))
            OVER (PARTITION BY shipment) AS outcome
    FROM logistics_fact
)
SELECT
    date_trunc('month', order_date)::DATE AS month_start,
    bpp_id,
    count(DISTINCT shipment) AS shipments,
    count(DISTINCT shipment) FILTER (outcome = 1) AS delivered,
    count(DISTINCT shipment) FILTER (outcome = 2) AS cancelled,
    count(DISTINCT shipment) FILTER (outcome = 3) AS in_process,
    count(DISTINCT shipment) FILTER (f_agent_assigned_at_date IS NOT NULL) AS agent_assigned,
    delivered / nullif(delivered + cancelled, 0) AS delivery_rate,
    count(DISTINCT (delivery_state_code, delivery_district))
        FILTER (delivery_state_code || delivery_district IS NOT NULL) AS districts_served
FROM lines
GROUP BY month_start, bpp_id
