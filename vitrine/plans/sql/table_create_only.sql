SELECT 1::BIGINT AS attempt, 'created' AS outcome, count(*) AS nb_lignes FROM prior_products
UNION ALL
SELECT 2, 'refused', count(*) FROM prior_products
UNION ALL
SELECT 3, 'replaced', count(*) FROM raw_products
