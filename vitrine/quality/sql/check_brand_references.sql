SELECT marque,
       CASE WHEN keys IS NULL THEN 'missing' WHEN keys > 1 THEN 'ambiguous' ELSE 'unused' END
           AS problem,
       coalesce(facts, 0) AS nb_facts, coalesce(keys, 0) AS nb_keys
FROM (SELECT brand AS marque, count(*) AS facts FROM stored_facts GROUP BY brand)
FULL JOIN (SELECT marque, count(*) AS keys FROM stored_brands GROUP BY marque) USING (marque)
WHERE marque IS NOT NULL AND (facts IS NULL OR keys IS DISTINCT FROM 1)
