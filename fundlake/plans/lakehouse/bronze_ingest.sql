SELECT table_name, bas_dd, count(*) AS row_cnt, count(*) AS stamped_cnt, 'landing' AS bronze_source,
    max(load_ts) AS last_load_ts
FROM {{landed_rows}}
GROUP BY table_name, bas_dd
