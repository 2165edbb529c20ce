WITH grouped_rows AS (SELECT label AS grp, * FROM {{transform/clean_products}}),
extremes AS (
    SELECT grp, count(*) FILTER (price > 60) AS premium, min(price) AS low, max(price) AS high
    FROM grouped_rows
    GROUP BY grp
)
SELECT grp AS categorie, nb_produits,
       round(price_double * 100) / 100 AS prix_moyen, round(rank_double * 100) / 100 AS score_moyen,
       round(low * 100) / 100 AS prix_min, round(high * 100) / 100 AS prix_max,
       premium AS nb_produits_premium, round(premium * 100 / nb_produits * 10) / 10 AS pct_premium
FROM {{transform/rounded_means}}
JOIN extremes USING (grp)
