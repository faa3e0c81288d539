-- uses: sub_category_daily
SELECT *
FROM sub_category_daily
WHERE order_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' AND category = 'Grocery'
