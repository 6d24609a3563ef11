SELECT order_id, order_item_id, product_id, seller_id, price, usual_price,
       @ratio(price, usual_price) AS times_usual
FROM (
    SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY product_id) AS usual_price
    FROM stg_order_items
    WHERE price > 0 AND NOT @blank(product_id)
)
WHERE price >= 20 * usual_price
