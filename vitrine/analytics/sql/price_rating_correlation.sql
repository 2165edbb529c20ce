SELECT label AS categorie, count(*) AS nb_produits,
       CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT rank) > 1 THEN corr(rank, price) END
           AS correlation,
       CASE WHEN count(DISTINCT price) > 1 THEN regr_slope(rank, price) END AS slope
FROM {{transform/clean_products}}
WHERE isfinite(price)
GROUP BY label
