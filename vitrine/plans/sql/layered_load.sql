FROM {{plans/star_counts}}
UNION ALL
SELECT 'staging', 'stored_brands', count(*) FROM stored_brands
