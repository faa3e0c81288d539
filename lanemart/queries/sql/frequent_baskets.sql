-- uses: b2c_fact
-- Sets grow one member at a time, and only frequent sets grow further.
WITH RECURSIVE entries AS (
    SELECT
        order_date || network_order_id AS basket,
        sub_category,
        count(DISTINCT basket) OVER () AS baskets,
        count(*) OVER (PARTITION BY sub_category) AS alone
    FROM b2c_fact
    WHERE network_order_id IS NOT NULL AND lower(sub_category) NOT IN ('', 'undefined')
), grown AS (
    SELECT basket, [sub_category] AS members, alone AS basket_count, baskets, alone / baskets AS by_chance
    FROM entries
    UNION ALL
    SELECT
        basket,
        members || [sub_category],
        count(*) OVER (PARTITION BY members, sub_category),
        baskets,
        by_chance * (alone / baskets)
    FROM grown
    JOIN entries USING (basket, baskets)
    WHERE sub_category > members[-1] AND basket_count >= 2 AND 500 * basket_count >= baskets
)
SELECT DISTINCT
    members AS sub_categories,
    len(members)::INTEGER AS set_size,
    basket_count,
    basket_count / baskets AS support,
    support / by_chance AS lift
FROM grown
WHERE set_size >= 2 AND basket_count >= 2 AND 500 * basket_count >= baskets
