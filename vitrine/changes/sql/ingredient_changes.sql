WITH n AS (
    FROM {{changes/first_listings}} JOIN {{analytics/ingredient_bridge}} USING (row_id)
), o AS (
    WITH raw_products AS (FROM prior_products)
    FROM {{changes/first_listings}} JOIN {{analytics/ingredient_bridge}} USING (row_id)
), uses AS (
    SELECT ingredient, o.row_id IS NULL AS is_added, n.row_id IS NULL AS is_removed
    FROM o
    FULL JOIN n USING (brand, name, ingredient)
    QUALIFY bool_or(NOT is_added AND NOT is_removed) OVER (PARTITION BY brand, name)
)
SELECT ingredient, count(*) FILTER (is_added) AS nb_added,
       count(*) FILTER (is_removed) AS nb_removed
FROM uses
WHERE is_added OR is_removed
GROUP BY ingredient
