SELECT to_timestamp(floor(epoch(start_ts) / 3600) * 3600) AS window_start, layer, count(*) AS attempt_cnt,
    count(*) FILTER (status = 'FAILED') AS failed_cnt,
    ifnull(sum(rows_written) FILTER (status = 'SUCCEEDED'), 0)::BIGINT AS rows_written
FROM (SELECT DISTINCT * FROM task_runs)
GROUP BY ALL
