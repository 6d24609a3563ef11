-- Every staged order row with its status folded and its times read.
SELECT *, @folded(order_status) AS statut,
       @time(order_purchase_timestamp) AS purchased_at,
       @time(order_approved_at) AS approved_at,
       @time(order_delivered_carrier_date) AS shipped_at,
       @time(order_delivered_customer_date) AS delivered_at,
       @time(order_estimated_delivery_date) AS estimated_at,
       (len([t FOR t IN [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                         order_delivered_customer_date, order_estimated_delivery_date]
             IF NOT @blank(t)])
        - list_count([purchased_at, approved_at, shipped_at, delivered_at, estimated_at])
       )::INTEGER AS n_unreadable
FROM stg_orders
