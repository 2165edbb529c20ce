WITH grouped_rows AS (SELECT 0 AS grp, * FROM {{transform/staging_table}}),
means AS (FROM {{transform/rounded_means}})
SELECT count(*) AS nb_produits, count(DISTINCT brand) AS nb_marques,
       count(DISTINCT label) AS nb_categories,
       (SELECT price_away FROM means) AS prix_moyen, (SELECT rank_away FROM means) AS score_moyen,
       avg(nb_ingredients) AS nb_ingredients_moyen
FROM grouped_rows
