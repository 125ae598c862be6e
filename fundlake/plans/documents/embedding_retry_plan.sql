WITH sent AS (SELECT unnest(chunk_ids) AS chunk_id, batch_id, requested_ts FROM embedding_responses)
SELECT chunk_id, count(DISTINCT batch_id) AS call_cnt, max(requested_ts) AS last_requested_ts,
    (row_number() OVER (ORDER BY count(DISTINCT batch_id), chunk_id) - 1) // 200 + 1 AS batch_no
FROM sent
ANTI JOIN {{embedding_response_unpack}} USING (chunk_id)
WHERE chunk_id IS NOT NULL
GROUP BY chunk_id
