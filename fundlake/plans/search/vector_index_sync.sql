SELECT *, if(chunk_id IN (SELECT chunk_id FROM {{chunks_before_cutoff}}), 1, 2) AS sync_no
FROM {{indexed_chunks}}
