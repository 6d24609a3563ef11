WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id,
           CASE WHEN NOT @blank(customer_unique_id) THEN customer_unique_id END AS person
    FROM (FROM stg_customers UNION ALL BY NAME FROM cdc_customers) WHERE NOT @blank(customer_id)
), reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM held
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reach r JOIN held a ON a.customer_id = r.other JOIN held b USING (person)
)
SELECT r.customer_id, min(other) AS group_id, count(DISTINCT other) AS n_accounts,
       count(DISTINCT person) AS n_person_ids
FROM reach r JOIN held h ON h.customer_id = r.other GROUP BY ALL
