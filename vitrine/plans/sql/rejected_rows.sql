WITH source_rows AS (
    SELECT *, min(row_id) OVER (
        PARTITION BY label, brand, name, price, rank, ingredients,
                     combination, dry, normal, oily, sensitive
    ) AS first_row_id
    FROM raw_products
)
SELECT row_id,
       CASE WHEN row_id > first_row_id THEN 'duplicate'
            WHEN name IS NULL OR brand IS NULL THEN 'missing_key'
            WHEN coalesce(clean_price, 0) <= 0 THEN 'invalid_price'
            WHEN coalesce(clean_rank, -1) NOT BETWEEN 0 AND 5 THEN 'invalid_rank' END AS reason,
       nullif(first_row_id, row_id) AS duplicate_of, brand, name, price, rank
FROM {{transform/typed_rows}}
WHERE reason IS NOT NULL
