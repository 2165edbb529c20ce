WITH pieces AS (
    SELECT row_id, unnest(list) AS piece, generate_subscripts(list, 1) AS place
    FROM (
        SELECT row_id, string_split(nullif(ingredients, 'nan'), ',') AS list
        FROM {{transform/clean_products}}
    )
)
SELECT row_id,
       lower(regexp_replace(piece, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'))
           AS ingredient,
       min(place) AS list_place
FROM pieces
WHERE ingredient != ''
GROUP BY ALL
