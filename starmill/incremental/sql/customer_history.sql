-- uses: customer_members, customer_changes
WITH instants AS (
    SELECT DISTINCT ON (customer_id, changed_at) *,
           if(op = 'D', NULL, [customer_unique_id, code_postal, ville, etat]) AS state
    FROM (FROM customer_members UNION ALL BY NAME FROM customer_changes)
    ORDER BY customer_id, changed_at, change_id DESC
), turns AS (
    FROM instants
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT customer_id, (count(state) OVER timeline)::INTEGER AS version_no,
       customer_unique_id, code_postal, ville, etat, changed_at AS valid_from,
       lead(changed_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
QUALIFY state IS NOT NULL
