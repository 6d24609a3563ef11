-- uses: timed_orders
SELECT order_id, purchased_at, approved_at, shipped_at, delivered_at, estimated_at, n_unreadable
FROM timed_orders
