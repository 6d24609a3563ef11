-- uses: seller_candidates
SELECT * FROM seller_candidates
WHERE NOT @blank(seller_id)
QUALIFY count(*) OVER (PARTITION BY seller_id) = 1
