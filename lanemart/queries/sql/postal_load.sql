SELECT *
FROM (SELECT DISTINCT pincode, district, state, state_code FROM postal_codes WHERE pincode <> '')
QUALIFY count(*) OVER (PARTITION BY pincode) = 1
