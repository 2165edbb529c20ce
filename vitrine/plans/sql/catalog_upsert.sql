WITH winners AS (FROM {{changes/winning_updates}})
SELECT name, brand, label, price, rank, segment_prix, score_popularite, est_premium,
       nb_ingredients, nb_types_peau_compatibles, update_id
FROM (
    FROM winners WHERE op = 'upsert'
    UNION ALL BY NAME
    FROM {{changes/first_listings}} ANTI JOIN winners USING (brand, name)
)
