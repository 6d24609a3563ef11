-- uses: customer_candidates
SELECT * FROM customer_candidates
WHERE NOT @blank(customer_id)
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
