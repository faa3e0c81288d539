-- uses: postal_load
SELECT COLUMNS('.+') AS 'delivery_\0' FROM postal_load
