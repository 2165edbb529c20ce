SELECT fact_id, load_id, test FROM {{quality/checked_facts}} WHERE violated
