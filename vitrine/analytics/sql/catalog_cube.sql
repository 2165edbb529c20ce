SELECT brand AS marque, label AS categorie, segment_prix, count(*) AS nb_produits,
       count(*) FILTER (price > 60) AS nb_produits_premium,
       avg(price) AS prix_moyen, avg(rank) AS score_moyen
FROM {{transform/staging_table}}
GROUP BY CUBE (brand, label, segment_prix)
HAVING nb_produits > 0
