-- uses: whole_orders
SELECT * EXCLUDE (feed) FROM whole_orders WHERE feed = 'b2b'
