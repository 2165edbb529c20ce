SELECT brand AS marque, count(*) AS nb_produits, count(*) OVER spelling AS nb_spellings,
       first_value(brand) OVER (spelling ORDER BY count(*) DESC, brand) AS usual_marque
FROM {{transform/clean_products}}
GROUP BY brand
WINDOW spelling AS (
    PARTITION BY regexp_replace(lower(nfc_normalize(brand)), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')
)
QUALIFY nb_spellings > 1
