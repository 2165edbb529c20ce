SELECT min(row_id) AS row_id, * EXCLUDE (row_id), count(*) AS nb_copies
FROM raw_products
GROUP BY ALL
