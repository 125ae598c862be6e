WITH attempts AS (
    SELECT *,
        row_number() OVER (PARTITION BY run_id, layer, table_name ORDER BY attempt DESC, task_run_id DESC) = 1
            AS is_final
    FROM (SELECT DISTINCT * FROM task_runs)
)
SELECT run_id, min(start_ts) AS started_ts,
    CASE WHEN bool_and(end_ts IS NOT NULL) THEN max(end_ts) END AS ended_ts,
    CASE WHEN ended_ts >= started_ts THEN (epoch_us(ended_ts) - epoch_us(started_ts)) / 1e6 END
        AS duration_seconds,
    count(*) FILTER (is_final) AS task_cnt, count(*) FILTER (NOT is_final) AS retry_cnt,
    ifnull(sum(rows_written) FILTER (status = 'SUCCEEDED'), 0)::BIGINT AS rows_written,
    CASE
        WHEN bool_and(status = 'SUCCEEDED') FILTER (is_final) THEN 'SUCCEEDED'
        WHEN bool_or(status = 'FAILED') FILTER (is_final) THEN 'FAILED'
        ELSE 'INCOMPLETE'
    END AS run_status
FROM attempts
GROUP BY run_id
