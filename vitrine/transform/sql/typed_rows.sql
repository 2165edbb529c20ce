-- `source_rows` with its stripped texts and parsed numbers as further columns.
SELECT * EXCLUDE (padding, number),
       regexp_replace(name, padding, '', 'g') AS clean_name,
       regexp_replace(brand, padding, '', 'g') AS clean_brand,
       coalesce(regexp_replace(label, padding, '', 'g'), 'nan') AS clean_label,
       CASE WHEN regexp_full_match(price, number) THEN try_cast(price AS DOUBLE) END AS clean_price,
       CASE WHEN regexp_full_match(rank, number) THEN try_cast(rank AS DOUBLE) END AS clean_rank
FROM (
    SELECT *,
           '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$' AS padding,
           '(?i)[\t-\r ]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)[\t-\r ]*' AS number
    FROM source_rows
)
