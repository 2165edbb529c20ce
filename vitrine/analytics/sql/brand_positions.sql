-- The means and price positioning of each brand, which is the `grp` of `grouped_rows`.
SELECT grp AS marque, nb_produits, price_even AS prix_moyen, rank_even AS score_moyen,
       ['budget', 'milieu_de_gamme', 'premium', 'luxe']
           [1 + len([edge FOR edge IN [20, 50, 100] IF edge <= price_even])] AS positionnement
FROM {{transform/rounded_means}}
