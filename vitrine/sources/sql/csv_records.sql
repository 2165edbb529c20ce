-- Every record of every file, the header being record 0. Holds for well-formed quoting.
WITH texts AS (
    SELECT file_id, regexp_extract_all(
        regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'
    ) AS texts
    FROM catalog_files
), records AS (
    SELECT file_id, generate_subscripts(texts, 1) - 1 AS record_no, unnest(texts) AS text FROM texts
), fields AS (
    SELECT file_id, record_no, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || text, ',((?:"[^"]*"|[^",])*)', 1)
    ] AS fields
    FROM records
)
SELECT file_id, record_no,
       first_value(fields) OVER (PARTITION BY file_id ORDER BY record_no) AS header,
       [if(field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
                     '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
           NULL, field) FOR field IN fields] AS cells
FROM fields
