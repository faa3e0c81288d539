-- uses: postal_load postal_corrections
SELECT *, 'inserted' AS change_type FROM postal_corrections ANTI JOIN postal_load USING (pincode)
UNION ALL
SELECT *, 'updated' FROM (FROM postal_corrections EXCEPT FROM postal_load) SEMI JOIN postal_load USING (pincode)
UNION ALL
SELECT *, 'unchanged' FROM (FROM postal_corrections INTERSECT FROM postal_load)
UNION ALL
SELECT *, 'unchanged' FROM postal_load ANTI JOIN postal_corrections USING (pincode)
