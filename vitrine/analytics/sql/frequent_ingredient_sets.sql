WITH RECURSIVE uses AS MATERIALIZED (FROM {{analytics/ingredient_bridge}}),
size AS MATERIALIZED (SELECT count(*) AS n FROM {{transform/clean_products}}),
hits AS (
    SELECT DISTINCT row_id, []::VARCHAR[] AS members FROM uses
    UNION ALL
    SELECT row_id, list_append(members, ingredient)
    FROM hits
    JOIN uses USING (row_id)
    WHERE ingredient > coalesce(members[-1], '')
    QUALIFY 50 * count(*) OVER (PARTITION BY members, ingredient) >= (FROM size)
)
SELECT array_to_string(members, ',') AS ingredient_set, len(members) AS set_size,
       count(*) AS nb_produits, count(*) / (FROM size) AS support
FROM hits
WHERE len(members) > 1
GROUP BY members
