SELECT make_timestamp(epoch_us(loaded_at))::DATE AS load_date, test, count(*) AS nb_rows,
       count(*) FILTER (violated) AS nb_erreurs, nb_erreurs / nb_rows AS error_rate,
       if(nb_erreurs = 0, 'PASS', 'FAIL') AS statut
FROM {{quality/checked_facts}}
GROUP BY load_date, test
