WITH source_rows AS (
    SELECT file_id, record_no > 0 AS is_data, generate_subscripts(header, 1) AS column_no,
           unnest(header) AS column_name, unnest(cells) AS price,
           '' AS name, '' AS brand, '' AS label, '' AS rank
    FROM {{sources/csv_records}}
    WHERE len(cells) <= len(header)
), cells AS (
    SELECT *, price AS cell, clean_price AS number,
           regexp_full_match(price, '[\t-\r ]*[+-]?\d+[\t-\r ]*')
               AND try_cast(price AS BIGINT) IS NOT NULL AS is_whole
    FROM {{transform/typed_rows}}
)
SELECT file_id, column_no, column_name,
       CASE WHEN bool_and(is_whole) FILTER (is_data) THEN 'bigint'
            WHEN bool_and(cell IS NULL OR number IS NOT NULL) FILTER (is_data) THEN 'double'
            ELSE 'string' END AS type_name,
       count(*) FILTER (is_data AND cell IS NULL) AS nb_manquants
FROM cells
GROUP BY file_id, column_no, column_name
