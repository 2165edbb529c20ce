WITH source_rows AS (FROM {{transform/dedup_rows}})
SELECT row_id, clean_label AS label, clean_brand AS brand, clean_name AS name,
       clean_price AS price, clean_rank AS rank,
       ingredients, combination, dry, normal, oily, sensitive
FROM {{transform/typed_rows}}
WHERE clean_name IS NOT NULL AND clean_brand IS NOT NULL
  AND clean_price > 0 AND clean_rank BETWEEN 0 AND 5
