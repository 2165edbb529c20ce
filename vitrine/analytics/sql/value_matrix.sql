SELECT name AS produit, brand AS marque, label AS categorie, price AS prix, rank AS score,
       segment_prix,
       CASE WHEN price < 30 THEN if(rank >= 4, 'bonne_affaire', 'standard')
            WHEN price < 60 THEN 'standard'
            WHEN rank >= 4 THEN 'premium_justifie'
            ELSE if(rank < 3, 'surpaye', 'standard') END AS profil_rapport_qualite_prix
FROM {{transform/staging_table}}
