SELECT unnest(['staging.stg_produits_clean', 'mart.analyse_marques', 'mart.analyse_categories',
               'mart.top_produits_par_categorie', 'mart.matrice_prix_score']) AS view_name,
       'published' AS status,
       unnest([count(*), count(DISTINCT brand), count(DISTINCT label),
               (SELECT count(*) FROM {{analytics/top_products_per_category}}),
               count(*)]) AS nb_lignes
FROM {{transform/clean_products}}
