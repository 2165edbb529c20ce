WITH outcomes AS (SELECT test_no AS id, statut FROM {{quality/quality_suite}})
FROM {{quality/outcome_totals}}
