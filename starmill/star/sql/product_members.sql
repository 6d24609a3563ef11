-- uses: product_candidates
SELECT * FROM product_candidates
WHERE NOT @blank(product_id)
QUALIFY count(*) OVER (PARTITION BY product_id) = 1
