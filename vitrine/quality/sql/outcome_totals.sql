-- The totals and verdict of `outcomes`, which has `id` and `statut`.
SELECT count(*) AS nb_total,
       count(*) FILTER (statut = 'PASS') AS nb_pass,
       count(*) FILTER (statut = 'FAIL') AS nb_fail,
       count(*) FILTER (statut = 'ERROR') AS nb_error,
       round_even(1000 * nb_pass / nullif(nb_total, 0), 0) / 10 AS taux_reussite,
       coalesce(string_agg(id, ',' ORDER BY id) FILTER (statut = 'FAIL'), '') AS failed_rules,
       nb_fail = 0 AS succes
FROM outcomes
