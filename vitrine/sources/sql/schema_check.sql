WITH expected AS (
    SELECT file_id,
           unnest(['Label', 'Brand', 'Name', 'Price', 'Rank', 'Ingredients']) AS column_name
    FROM catalog_files
)
SELECT file_id, column_name, coalesce(list_contains(header, column_name), false) AS present,
       list_position(header, column_name)::BIGINT AS column_no
FROM expected
LEFT JOIN (FROM {{sources/csv_records}} WHERE record_no = 0) USING (file_id)
