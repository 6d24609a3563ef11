-- uses: sales
SELECT order_id, ca, paid, (coalesce(paid, 0) - coalesce(ca, 0))::DECIMAL(18, 2) AS difference,
       CASE WHEN ca IS NULL THEN 'no_fact_rows' WHEN paid IS NULL THEN 'no_payment'
            WHEN paid < ca THEN 'underpaid' ELSE 'overpaid' END AS finding
FROM (SELECT order_id, sum(montant_total)::DECIMAL(18, 2) AS ca FROM sales GROUP BY ALL)
FULL JOIN (SELECT order_id, sum(montant)::DECIMAL(18, 2) AS paid FROM payments_by_type GROUP BY ALL)
USING (order_id)
WHERE ca IS DISTINCT FROM paid
