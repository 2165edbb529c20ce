WITH sets AS (
    SELECT ingredient_set AS members, nb_produits AS n FROM {{analytics/frequent_ingredient_sets}}
), counts AS (
    FROM sets UNION ALL SELECT ingredient, nb_produits FROM {{analytics/ingredient_stats}}
), rules AS (
    SELECT array_to_string([item FOR item IN items IF item != ingredient], ',') AS given, *
    FROM (SELECT string_split(members, ',') AS items, unnest(items) AS ingredient, n FROM sets)
)
SELECT given, ingredient, rules.n AS nb_produits, rules.n / premise.n AS confidence,
       confidence / (single.n / (SELECT count(*) FROM {{transform/clean_products}})) AS lift
FROM rules
JOIN counts AS premise ON premise.members = given
JOIN counts AS single ON single.members = ingredient
