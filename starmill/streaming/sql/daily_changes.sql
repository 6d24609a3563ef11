-- uses: order_changes
SELECT changed_at::DATE AS change_date, op, statut, count(*) AS n_changes,
       count(*) FILTER (captured_at > changed_at + INTERVAL 24 HOURS) AS n_late,
       max(captured_at) AS last_captured_at
FROM order_changes GROUP BY ALL
