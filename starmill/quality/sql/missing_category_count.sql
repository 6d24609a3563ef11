SELECT count(*) FILTER (@blank(product_category_name)) AS produits_sans_categorie FROM stg_products
