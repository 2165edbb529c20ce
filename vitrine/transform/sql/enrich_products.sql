WITH source_rows AS (FROM raw_products),
priced_rows AS (
    SELECT * REPLACE (clean_price AS price, clean_rank AS rank) FROM {{transform/typed_rows}}
)
SELECT row_id, segment_prix, nb_ingredients, score_popularite, est_premium,
       nb_types_peau_compatibles
FROM {{transform/derived_columns}}
