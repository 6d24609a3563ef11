-- The orders before any change (batch 0) and after each of three batches of changes.
-- uses: usable_orders
WITH seen AS (
    SELECT batch_no, c.* FROM cdc_orders c
    JOIN (VALUES (1, DATE '2018-01-01'), (2, DATE '2018-07-01'), (3, DATE 'infinity'))
        AS batches(batch_no, horizon) ON captured_at < horizon
    WHERE NOT @blank(order_id)
    UNION ALL BY NAME
    SELECT batch_no::INTEGER AS batch_no, o.* FROM usable_orders o, range(4) AS batches(batch_no)
)
SELECT batch_no, order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       change_id
FROM seen
QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
    PARTITION BY batch_no, order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC)
