SELECT ingredient, count(*) AS nb_produits, count(DISTINCT brand) AS nb_marques,
       count(DISTINCT label) AS nb_categories, avg(price) AS prix_moyen, avg(rank) AS score_moyen
FROM {{analytics/ingredient_bridge}}
JOIN {{transform/clean_products}} USING (row_id)
GROUP BY ingredient
