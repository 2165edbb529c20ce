-- The first cleaned row of each product in `raw_products`.
FROM {{transform/staging_table}}
QUALIFY row_id = min(row_id) OVER (PARTITION BY brand, name)
