SELECT label AS categorie, row_number() OVER (ORDER BY min(row_id)) AS categorie_id
FROM {{transform/clean_products}}
GROUP BY label
