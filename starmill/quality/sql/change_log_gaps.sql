WITH positions AS (
    SELECT 'cdc_orders' AS log_name, change_id FROM cdc_orders
    UNION SELECT 'cdc_customers', change_id FROM cdc_customers
)
SELECT log_name, lag(change_id) OVER in_order + 1 AS first_missing, change_id - 1 AS last_missing,
       change_id - lag(change_id) OVER in_order - 1 AS n_missing
FROM positions
WINDOW in_order AS (PARTITION BY log_name ORDER BY change_id)
QUALIFY n_missing > 0
