WITH priced_rows AS (FROM {{transform/clean_products}})
FROM {{transform/derived_columns}}
