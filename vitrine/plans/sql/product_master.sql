WITH cleaned AS (
    (WITH raw_products AS (FROM prior_products)
     SELECT 'prior_products' AS source, 2 AS age, * FROM {{transform/clean_products}})
    UNION ALL
    SELECT 'raw_products', 1, * FROM {{transform/clean_products}}
    UNION ALL
    (WITH raw_products AS (FROM next_products)
     SELECT 'next_products', 0, * FROM {{transform/clean_products}})
), listings AS (
    SELECT *,
           [regexp_replace(lower(nfc_normalize(brand)), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'),
            regexp_replace(lower(nfc_normalize(name)), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'),
            if(brand = '' OR name = '', source || row_id, '')] AS product
    FROM cleaned
)
SELECT first(source ORDER BY age, row_id) AS source, first(row_id ORDER BY age, row_id) AS row_id,
       first(COLUMNS('^(brand|name|price|rank)$') ORDER BY age, row_id),
       first(label ORDER BY age, row_id) FILTER (label NOT IN ('', 'nan')) AS label,
       first(ingredients ORDER BY age, row_id) FILTER (NOT regexp_full_match(
           ingredients, '[\t-\r\x1c-\x1f\x85\pZ]*(nan)?[\t-\r\x1c-\x1f\x85\pZ]*'
       )) AS ingredients,
       first(combination ORDER BY age, row_id) FILTER (combination IN (0, 1)) AS combination,
       first(dry ORDER BY age, row_id) FILTER (dry IN (0, 1)) AS dry,
       first(normal ORDER BY age, row_id) FILTER (normal IN (0, 1)) AS normal,
       first(oily ORDER BY age, row_id) FILTER (oily IN (0, 1)) AS oily,
       first(sensitive ORDER BY age, row_id) FILTER (sensitive IN (0, 1)) AS sensitive,
       count(*) AS nb_rows, count(DISTINCT age) AS nb_sources
FROM listings
GROUP BY product
