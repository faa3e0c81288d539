-- Every line of the three retail feeds, cleaned by itself, with the outcome of the exclusion rules.
WITH lines AS (
    SELECT 'b2c' AS feed, * FROM b2c_lines
    UNION ALL BY NAME
    SELECT 'b2b' AS feed, * FROM b2b_lines
    UNION ALL BY NAME
    SELECT 'voucher' AS feed, * EXCLUDE (created_at), created_at AS created_on FROM voucher_lines
), timed AS (
    SELECT
        *,
        ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS white_space,
        CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND created_at >= '0001'
            THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%S') END AS ordered_at
    FROM lines
)
SELECT
    *,
    coalesce(created_on, ordered_at::DATE) AS order_date,
    lower(trim(seller_np, white_space)) || '-' || lower(trim(provider_id, white_space)) AS provider_key,
    coalesce(nullif(trim(order_status, white_space), ''), 'In-progress') AS status,
    CASE WHEN regexp_full_match(trim(qty, white_space), '[+-]?\d{1,18}(\.\d+)?')
        THEN round(regexp_extract(qty, '-?\d+(\.\d)?')::DECIMAL(38, 1)) ELSE 0 END AS items,
    CASE WHEN NOT regexp_matches(delivery_pincode, '\*|[xX]{3}') THEN delivery_pincode END AS open_delivery_pincode,
    CASE WHEN NOT regexp_matches(seller_pincode, '\*|[xX]{3}') THEN seller_pincode END AS open_seller_pincode,
    CASE
        WHEN order_date IS NULL THEN 'no_day'
        WHEN order_date < DATE '2023-11-01' THEN 'before_start'
        WHEN seller_np IS NULL THEN 'no_app'
        WHEN seller_np = 'staging.gateway.example' THEN 'test_traffic'
        ELSE 'kept'
    END AS outcome
FROM timed
