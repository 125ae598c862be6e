SELECT f.task_run_id, f.run_id, f.usernumber, f.layer, f.table_name, f.start_ts,
    f.failure.error_class AS error_class, regexp_extract(f.failure.message, '^[^\n]*') AS error_line,
    s.task_run_id AS recovered_by, s.end_ts AS recovered_ts
FROM task_runs f
LEFT JOIN (FROM task_runs WHERE status = 'SUCCEEDED') s
    ON s.usernumber = f.usernumber AND s.layer = f.layer AND s.table_name = f.table_name
    AND s.start_ts > f.start_ts
WHERE f.status = 'FAILED'
QUALIFY row_number() OVER (PARTITION BY f.task_run_id ORDER BY s.start_ts, s.task_run_id) = 1
