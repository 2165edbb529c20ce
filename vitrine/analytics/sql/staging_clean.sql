SELECT * EXCLUDE (fact_id, load_id, loaded_at, nb_types_peau_compatibles)
         RENAME (name AS nom_produit, brand AS marque, label AS categorie, price AS prix,
                 rank AS score)
FROM {{quality/facts_without_nan}}
WHERE COLUMNS(['name', 'price', 'rank']) IS NOT NULL
