WITH grouped_rows AS (SELECT segment_prix AS grp, * FROM {{transform/staging_table}})
SELECT grp AS segment_prix, nb_produits, price_away AS prix_moyen, rank_away AS score_moyen
FROM {{transform/rounded_means}}
