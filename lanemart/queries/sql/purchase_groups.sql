-- uses: consumer_lines logistics_fact
WITH RECURSIVE orders AS (
    SELECT DISTINCT network_order_id FROM consumer_lines WHERE network_order_id <> ''
), ties AS (
    SELECT *
    FROM (
        SELECT network_order_id, 'checkout' AS kind, network_transaction_id AS token FROM consumer_lines
        UNION
        SELECT network_retail_order_id, 'booking', transaction_id FROM logistics_fact
    )
    SEMI JOIN orders USING (network_order_id)
    WHERE token <> ''
), reach AS (
    SELECT network_order_id, network_order_id AS reached FROM orders
    UNION
    SELECT reach.network_order_id, other.network_order_id
    FROM reach
    JOIN ties AS one ON one.network_order_id = reached
    JOIN ties AS other USING (kind, token)
)
SELECT network_order_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY network_order_id
