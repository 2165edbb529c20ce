SELECT label AS categorie,
       row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, brand) AS place,
       brand AS marque, count(*) AS nb_produits,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS category_share,
       avg(rank) AS score_moyen
FROM {{transform/clean_products}}
GROUP BY label, brand
QUALIFY place <= 5
