-- uses: seller_roster
WITH days AS (
    SELECT provider_key, order_date, seller_state_code, seller_district
    FROM seller_roster
    WHERE seller_state_code || seller_district IS NOT NULL
    GROUP BY provider_key, order_date, seller_state_code, seller_district
    QUALIFY row_number() OVER (
        PARTITION BY provider_key, order_date ORDER BY count(*) DESC, seller_state_code, seller_district
    ) = 1
), runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY provider_key ORDER BY order_date)
            - row_number() OVER (PARTITION BY provider_key, seller_state_code, seller_district ORDER BY order_date)
            AS run
    FROM days
)
SELECT
    provider_key,
    min(order_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY provider_key ORDER BY valid_from) AS valid_to,
    max(order_date) AS last_seen,
    seller_state_code,
    seller_district,
    count(*) AS listing_days
FROM runs
GROUP BY provider_key, seller_state_code, seller_district, run
