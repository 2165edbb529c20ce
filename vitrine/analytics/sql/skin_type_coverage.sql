SELECT label AS categorie, skin_type, count(*) AS nb_produits,
       count(*) FILTER (flag = 1) AS nb_suitable, count(*) - count(flag) AS nb_unknown,
       avg(price) FILTER (flag = 1) AS prix_moyen, avg(rank) FILTER (flag = 1) AS score_moyen
FROM {{transform/clean_products}}
UNPIVOT INCLUDE NULLS (flag FOR skin_type IN (combination, dry, normal, oily, sensitive))
GROUP BY ALL
