SELECT marque,
       coalesce(issued, (SELECT coalesce(max(marque_id), 0) FROM stored_brands)
                        + row_number() OVER (PARTITION BY issued ORDER BY marque)) AS marque_id,
       CASE WHEN issued IS NULL THEN 'new' WHEN n IS NULL THEN 'retired' ELSE 'kept' END AS status,
       coalesce(n, 0) AS nb_produits
FROM (SELECT marque, min(marque_id) AS issued FROM stored_brands GROUP BY marque)
FULL JOIN (
    SELECT brand AS marque, count(*) AS n FROM {{transform/clean_products}} GROUP BY brand
) USING (marque)
