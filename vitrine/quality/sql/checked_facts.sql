-- One row per fact and standard row check, saying whether the check is violated.
SELECT fact_id, load_id, loaded_at, unnest([
    {test_no: 1, test: 'not_null: nom_produit', violated: name IS NULL},
    {test_no: 2, test: 'not_null: marque', violated: brand IS NULL},
    {test_no: 3, test: 'not_null: prix', violated: price IS NULL},
    {test_no: 4, test: 'range: prix > 0', violated: price <= 0},
    {test_no: 5, test: 'range: score entre 0 et 5', violated: rank NOT BETWEEN 0 AND 5},
    {test_no: 6, test: 'range: score_popularite entre 0 et 1',
     violated: score_popularite NOT BETWEEN 0 AND 1},
    {test_no: 7, test: 'accepted_values: segment_prix',
     violated: segment_prix NOT IN ('budget', 'milieu_de_gamme', 'premium', 'luxe', 'inconnu')},
    {test_no: 8, test: 'accepted_values: est_premium (0 ou 1)',
     violated: est_premium NOT IN (0, 1)},
    {test_no: 9, test: 'coherence: produit premium => prix > 60',
     violated: est_premium = 1 AND price <= 60}
], recursive := true)
FROM {{quality/facts_without_nan}}
