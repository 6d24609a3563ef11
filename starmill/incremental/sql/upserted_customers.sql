-- uses: customer_members, customer_changes
WITH final AS (
    SELECT DISTINCT ON (customer_id) customer_id, customer_unique_id, code_postal, ville, etat
    FROM (FROM customer_members UNION ALL BY NAME FROM customer_changes WHERE op <> 'D')
    ORDER BY customer_id, changed_at DESC NULLS LAST, change_id DESC
)
SELECT f.*, CASE WHEN m.customer_id IS NULL THEN 'inserted'
                 WHEN f IS DISTINCT FROM m THEN 'updated' ELSE 'unchanged' END AS action
FROM final f LEFT JOIN customer_members m ON m.customer_id = f.customer_id
