WITH attempts AS (
    SELECT DISTINCT *, status = 'SUCCEEDED' AS ok,
        CASE WHEN end_ts >= start_ts THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 END AS duration
    FROM task_runs
)
SELECT usernumber, layer, table_name, count(*) AS attempt_cnt, count(*) FILTER (ok) AS succeeded_cnt,
    count(*) FILTER (status = 'FAILED') AS failed_cnt,
    ifnull(sum(rows_written) FILTER (ok), 0)::BIGINT AS rows_written,
    avg(duration) FILTER (ok) AS avg_seconds, max(duration) FILTER (ok) AS max_seconds,
    max(end_ts) FILTER (ok) AS last_update_ts
FROM attempts
GROUP BY ALL
