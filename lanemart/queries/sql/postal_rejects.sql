WITH sheets AS (
    SELECT 'postal' AS sheet, * FROM postal_codes
    UNION
    SELECT 'corrections', * FROM postal_updates
)
SELECT
    *,
    CASE
        WHEN coalesce(pincode, '') = '' THEN 'no_pincode'
        WHEN count(*) OVER (PARTITION BY sheet, pincode) > 1 THEN 'conflict'
        WHEN sheet = 'corrections' AND district || state IS NULL THEN 'incomplete'
    END AS reason
FROM sheets
QUALIFY reason IS NOT NULL
