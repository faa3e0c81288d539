-- uses: delivery_places
SELECT DISTINCT delivery_state, delivery_district FROM delivery_places
