-- uses: sales
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT order_id, product_id FROM sales)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS nb_ensemble,
       a.n AS nb_a, b.n AS nb_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM sales) / (a.n * b.n) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) >= 2
