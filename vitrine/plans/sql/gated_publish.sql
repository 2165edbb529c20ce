SELECT load_id, count(DISTINCT fact_id) AS nb_rows,
       count(DISTINCT fact_id) FILTER (violated) AS nb_bad_rows,
       if(nb_bad_rows = 0, 'published', 'held') AS status,
       if(nb_bad_rows = 0, nb_rows, 0) AS nb_published
FROM {{quality/checked_facts}}
GROUP BY load_id
