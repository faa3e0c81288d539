-- uses: postal_load
SELECT COLUMNS('.+') AS 'seller_\0' FROM postal_load
