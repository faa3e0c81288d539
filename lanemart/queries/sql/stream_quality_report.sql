-- uses: retail_lines
SELECT
    order_date AS ord_date,
    seller_np,
    count(*) - count(fulfillment_id) AS null_fulfilment_id,
    count(*) - count(network_transaction_id) AS null_net_tran_id,
    count(*) - count(qty) AS null_qty,
    count(*) - count(item_fulfillment_id) AS null_itm_fulfilment_id,
    count(*) - count(*) FILTER (NOT contains(delivery_pincode, 'XXX')) AS null_del_pc,
    count(*) - count(created_at) AS null_created_date_time,
    count(*) - count(domain) AS null_domain,
    count(*) - count(*) FILTER (NOT contains(delivery_city, 'XXX')) AS null_del_cty,
    count(*) FILTER (
        order_status = 'Cancelled' AND regexp_matches(cancellation_code, 'Item Out of Stock|std:011') IS NOT FALSE
    ) AS null_cans_code,
    count(*) FILTER (order_status = 'Cancelled' AND cancelled_at IS NULL) AS null_cans_dt_time,
    count(*) - count(order_status) AS null_ord_stats,
    count(*) - count(fulfillment_status) AS null_fulfil_status,
    count(*) - count(sub_category) AS null_itm_cat,
    count(*) - count(category) AS null_cat_cons,
    count(*) - count(*) FILTER (NOT contains(seller_pincode, 'XXXX')) AS null_sell_pincode,
    count(*) - count(provider_id) AS null_prov_id,
    count(*) - count(item_id) AS null_itm_id,
    count(*) - count(seller_np) AS null_sell_np,
    count(*) - count(network_order_id) AS null_net_ord_id,
    count(*) - count(seller_city) AS null_sell_cty,
    count(*) AS total_orders,
    count(*) FILTER (order_status = 'Cancelled') AS total_canceled_orders
FROM retail_lines
WHERE feed = 'b2c' AND order_date IS NOT NULL
GROUP BY ALL
