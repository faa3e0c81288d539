-- uses: consumer_lines postal_load
WITH RECURSIVE offers AS (
    SELECT DISTINCT provider_key, item_id, pincode
    FROM consumer_lines
    JOIN postal_load ON pincode = trim(seller_pincode, white_space)
    WHERE item_id <> '' AND provider_key IS NOT NULL
), links AS (
    SELECT DISTINCT one.provider_key AS one_key, other.provider_key AS other_key
    FROM offers AS one
    JOIN offers AS other USING (item_id, pincode)
), reach AS (
    SELECT provider_key, provider_key AS reached FROM consumer_lines WHERE provider_key IS NOT NULL
    UNION
    SELECT provider_key, other_key FROM reach JOIN links ON one_key = reached
)
SELECT provider_key, min(reached) AS merchant_key, count(*) AS key_count FROM reach GROUP BY provider_key
