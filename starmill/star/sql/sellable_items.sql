-- Usable items with a valid amount, a known product and a known seller.
-- uses: usable_items, product_members, seller_members
SELECT order_id, order_item_id, product_id, seller_id, categorie_en, poids_g,
       s.code_postal AS code_postal_vendeur, s.ville AS ville_vendeur, s.etat AS etat_vendeur,
       @time(shipping_limit_date) AS ship_by, price AS prix_unitaire, freight_value AS frais_port,
       try_cast(price + freight_value AS DECIMAL(12, 2)) AS montant_total
FROM usable_items JOIN product_members USING (product_id) JOIN seller_members s USING (seller_id)
WHERE abs(price + freight_value) < 10000000000
