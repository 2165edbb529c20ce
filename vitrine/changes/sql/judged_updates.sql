-- Each update of the feed once, cleaned, with its status.
WITH source_rows AS (SELECT DISTINCT * FROM product_updates)
SELECT update_id,
       CASE WHEN coalesce(op, '') NOT IN ('upsert', 'delete') THEN 'invalid_op'
            WHEN changed_at IS NULL THEN 'missing_time'
            WHEN clean_brand IS NULL OR clean_name IS NULL THEN 'missing_key'
            WHEN op = 'delete' THEN 'accepted'
            WHEN coalesce(clean_price, 0) <= 0 THEN 'invalid_price'
            WHEN coalesce(clean_rank, -1) NOT BETWEEN 0 AND 5 THEN 'invalid_rank'
            ELSE 'accepted' END AS status,
       op, changed_at, clean_brand AS brand, clean_name AS name, clean_label AS label,
       clean_price AS price, clean_rank AS rank,
       received_at, ingredients, combination, dry, normal, oily, sensitive
FROM {{transform/typed_rows}}
