WITH grouped_rows AS (SELECT brand AS grp, * FROM {{transform/clean_products}})
SELECT grp AS marque, nb_produits,
       if(isinf(price_double), price_double, round_even(price_double * 100, 0) / 100) AS prix_moyen,
       round_even(rank_double * 100, 0) / 100 AS score_moyen,
       row_number() OVER (ORDER BY grp) AS marque_id
FROM {{transform/rounded_means}}
