SELECT marque, positionnement, nb_produits,
       count(*) FILTER (profil_rapport_qualite_prix = 'bonne_affaire') AS nb_bonne_affaire,
       count(*) FILTER (profil_rapport_qualite_prix = 'premium_justifie') AS nb_premium_justifie,
       count(*) FILTER (profil_rapport_qualite_prix = 'surpaye') AS nb_surpaye,
       count(*) FILTER (profil_rapport_qualite_prix = 'standard') AS nb_standard
FROM {{analytics/value_matrix}}
JOIN {{analytics/brand_ranking}} USING (marque)
GROUP BY ALL
