WITH per_key AS (
    SELECT table_name, bas_dd, bas_dd IS NOT NULL AND list_count(entity) = len(entity) AS keyed,
        count(*) AS copies, count(DISTINCT content) AS versions, max(load_ts) AS load_ts
    FROM {{landed_rows}}
    GROUP BY table_name, bas_dd, entity
)
SELECT table_name, bas_dd, sum(copies)::BIGINT AS row_cnt,
    ifnull(sum(copies) FILTER (NOT keyed), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (keyed) AS key_cnt,
    ifnull(sum(copies - 1) FILTER (keyed), 0)::BIGINT AS surplus_rows,
    count(*) FILTER (keyed AND versions > 1) AS conflicting_keys,
    max(load_ts) AS last_load_ts
FROM per_key
GROUP BY table_name, bas_dd
