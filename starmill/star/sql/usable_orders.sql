-- uses: timed_orders
SELECT * FROM (SELECT DISTINCT * FROM timed_orders WHERE NOT @blank(order_id))
QUALIFY count(*) OVER (PARTITION BY order_id) = 1
