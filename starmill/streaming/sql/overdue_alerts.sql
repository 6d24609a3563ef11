-- uses: order_changes
WITH latest AS (
    SELECT *, (max(changed_at) OVER ())::DATE AS today,
           (@time(order_estimated_delivery_date))::DATE AS estimated_date,
           (@time(order_delivered_customer_date))::DATE AS arrived
    FROM order_changes WHERE NOT @blank(order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT order_id, estimated_date, arrived IS NOT NULL AS resolved,
       (coalesce(arrived, today) - estimated_date)::INTEGER AS retard_jours
FROM latest
WHERE op <> 'D' AND retard_jours > 0
  AND (resolved OR coalesce(statut, '') NOT IN ('delivered', 'canceled', 'out_of_stock'))
