-- The rows of each table of the star schema built from `raw_products`.
SELECT unnest(['staging', 'dimensions', 'dimensions', 'mart']) AS layer,
       unnest(['stg_produits', 'dim_marques', 'dim_categories', 'fait_produits']) AS table_name,
       unnest([count(*), count(DISTINCT brand), count(DISTINCT label), count(*)]) AS nb_lignes
FROM {{transform/clean_products}}
