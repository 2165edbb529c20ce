WITH source_rows AS (FROM raw_products), cells AS (
    SELECT row_id, unnest(['price', 'rank']) AS column_name, unnest([price, rank]) AS raw_text,
           unnest([clean_price, clean_rank]) AS number
    FROM {{transform/typed_rows}}
)
SELECT column_name, raw_text, count(*) AS nb_rows, min(row_id) AS first_row_id
FROM cells
WHERE raw_text IS NOT NULL AND number IS NULL
GROUP BY ALL
