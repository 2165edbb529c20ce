WITH outcomes AS (SELECT rule_id AS id, statut FROM {{quality/check_with_tolerance}})
FROM {{quality/outcome_totals}}
