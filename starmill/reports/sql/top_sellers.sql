-- uses: seller_cumulative_share
SELECT seller_id, etat, ca, rang
FROM seller_cumulative_share JOIN seller_members USING (seller_id)
QUALIFY row_number() OVER (ORDER BY rang, seller_id) <= 10
