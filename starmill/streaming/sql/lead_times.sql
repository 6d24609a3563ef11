-- uses: order_changes
SELECT order_id, p.change_id AS placed_id, d.change_id AS delivered_id,
       p.changed_at AS placed_at, d.changed_at AS delivered_at,
       (d.changed_at::DATE - p.changed_at::DATE)::INTEGER AS lead_days
FROM order_changes p JOIN order_changes d USING (order_id)
WHERE NOT @blank(order_id) AND p.op = 'I' AND d.op = 'U' AND d.statut = 'delivered'
  AND d.changed_at BETWEEN p.changed_at AND p.changed_at + INTERVAL 60 DAYS
