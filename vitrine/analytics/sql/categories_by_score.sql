WITH grouped_rows AS (SELECT label AS grp, * FROM {{transform/clean_products}}),
premiums AS (SELECT grp, count(*) FILTER (price > 60) AS premium FROM grouped_rows GROUP BY grp)
SELECT row_number() OVER (ORDER BY rank_away DESC, grp) AS line_no, grp AS categorie, nb_produits,
       price_away AS prix_moyen, rank_away AS score_moyen,
       (2000 * premium + nb_produits) // (2 * nb_produits) / 10 AS pct_premium
FROM {{transform/rounded_means}}
JOIN premiums USING (grp)
