WITH new_cells AS (FROM {{quality/raw_cells}}),
old_cells AS (WITH raw_products AS (FROM prior_products) FROM {{quality/raw_cells}}),
cells AS (SELECT *, true AS is_new FROM new_cells UNION ALL SELECT *, false FROM old_cells)
SELECT column_name,
       avg((cell IS NULL)::INT) FILTER (NOT is_new) AS old_null_share,
       avg((cell IS NULL)::INT) FILTER (is_new) AS new_null_share,
       count(DISTINCT cell) FILTER (NOT is_new) AS old_distinct,
       count(DISTINCT cell) FILTER (is_new) AS new_distinct,
       count(DISTINCT cell) - old_distinct AS nb_unseen
FROM cells
GROUP BY column_name
