SELECT test_no::BIGINT AS test_no, test, if(nb_erreurs = 0, 'PASS', 'FAIL') AS statut, nb_erreurs
FROM (
    SELECT test_no, test, count(*) FILTER (violated) AS nb_erreurs
    FROM {{quality/checked_facts}}
    GROUP BY ALL
    UNION ALL
    SELECT 10, 'not_empty: dim_marques', (count(*) = 0)::BIGINT FROM stored_brands
)
