SELECT categorie, produit, marque, prix, score, segment_prix,
       row_number() OVER best_first AS rang_dans_categorie
FROM {{analytics/value_matrix}}
WINDOW best_first AS (PARTITION BY categorie ORDER BY score DESC, prix, produit, marque)
QUALIFY rang_dans_categorie <= 5
