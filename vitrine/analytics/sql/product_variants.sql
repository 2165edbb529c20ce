WITH listed AS (
    SELECT brand, name, arg_min(price, row_id) AS price
    FROM {{transform/clean_products}}
    WHERE isfinite(price)
    GROUP BY ALL
)
SELECT v.brand, v.name, b.name AS base_name, lower(string_split(v.name, ' ')[-1]) AS variant,
       v.price, b.price AS base_price
FROM listed v
JOIN listed b
  ON b.brand = v.brand AND b.name = regexp_extract(v.name, '(?s)^(.*[^ ,-])[ ,-]* [^ ]+$', 1)
WHERE b.name != ''
