-- uses: orphan_ids
SELECT coalesce(sum(n_rows), 0)::BIGINT AS items_sans_produit
FROM orphan_ids WHERE relation = 'item_product'
