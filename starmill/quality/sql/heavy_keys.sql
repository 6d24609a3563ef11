SELECT column_name, key_id, count(*) AS n_rows
FROM stg_order_items UNPIVOT (key_id FOR column_name IN (seller_id, product_id))
WHERE NOT @blank(key_id)
GROUP BY ALL HAVING 100 * n_rows >= (SELECT count(*) FROM stg_order_items)
