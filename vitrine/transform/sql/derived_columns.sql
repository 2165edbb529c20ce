-- `priced_rows` with the five derived columns.
SELECT *,
       CASE WHEN price IS NULL THEN 'inconnu'
            WHEN price >= 80 THEN 'luxe'
            WHEN price >= 40 THEN 'premium'
            WHEN price >= 15 THEN 'milieu_de_gamme'
            ELSE 'budget' END AS segment_prix,
       coalesce(len(string_split(nullif(ingredients, 'nan'), ',')), 0) AS nb_ingredients,
       rank / 5 AS score_popularite,
       coalesce(price > 60, false)::BIGINT AS est_premium,
       coalesce(list_sum([combination, dry, normal, oily, sensitive]), 0)::BIGINT
           AS nb_types_peau_compatibles
FROM priced_rows
