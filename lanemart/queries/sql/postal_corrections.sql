-- The usable rows of the sheet of corrections.
SELECT *
FROM (SELECT DISTINCT pincode, district, state, state_code FROM postal_updates WHERE pincode <> '')
QUALIFY count(*) OVER (PARTITION BY pincode) = 1 AND district IS NOT NULL AND state IS NOT NULL
