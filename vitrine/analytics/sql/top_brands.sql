SELECT * EXCLUDE (rang_score, rang_catalogue)
FROM {{analytics/brand_ranking}}
ORDER BY rang_score, marque
LIMIT 5
