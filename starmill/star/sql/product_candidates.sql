SELECT DISTINCT product_id,
       if(@blank(p.product_category_name), 'inconnu', p.product_category_name) AS categorie_pt,
       coalesce((
           SELECT min(product_category_name_english) FROM stg_category_translation t
           WHERE @folded(t.product_category_name) = @folded(p.product_category_name)
             AND NOT @blank(product_category_name_english)
       ), 'unknown') AS categorie_en,
       @measure(product_weight_g) AS poids_g,
       @measure(product_length_cm) AS longueur_cm,
       @measure(product_height_cm) AS hauteur_cm,
       @measure(product_width_cm) AS largeur_cm,
       @measure(product_photos_qty) AS nb_photos
FROM stg_products p
