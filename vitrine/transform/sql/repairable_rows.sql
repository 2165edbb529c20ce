WITH strict AS (
    WITH source_rows AS (FROM raw_products) FROM {{transform/typed_rows}}
), plain AS (
    SELECT row_id, label, brand, name, price AS price_text, rank AS rank_text,
           translate(
               regexp_replace(
                   COLUMNS('^(price|rank)$'),
                   '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
               ),
               '０１２３４５６７８９．', '0123456789.'
           )
    FROM strict
    WHERE clean_price IS NULL OR clean_rank IS NULL
), bare AS (
    SELECT * REPLACE (
        price.regexp_replace('^[$€£][\t\p{Zs}]?|[\t\p{Zs}]?[$€£]$', '', 'g')
             .regexp_replace('^(\d{1,3})[\t\p{Zs}_](\d{3})(\D|$)', '\1\2\3') AS price,
        rank.regexp_replace(' ?/ ?5$', '') AS rank
    )
    FROM plain
), source_rows AS (
    SELECT * EXCLUDE (price, rank),
           regexp_replace(COLUMNS('^(price|rank)$'), '^(\d+),(\d\d?)$', '\1.\2')
    FROM bare
)
SELECT row_id, brand, name, price_text, rank_text, clean_price AS price, clean_rank AS rank
FROM {{transform/typed_rows}}
WHERE name IS NOT NULL AND brand IS NOT NULL AND clean_price > 0 AND clean_rank BETWEEN 0 AND 5
