WITH listed AS (
    SELECT *, try_cast(body AS JSON) AS reply,
        CASE
            WHEN json_exists(reply, '$.predictions') THEN json_extract(reply, '$.predictions')
            WHEN json_exists(reply, '$.data') THEN json_extract(reply, '$.data')
            ELSE json_extract(reply, '$.outputs')
        END AS payload
    FROM embedding_responses
    WHERE http_status = 200
), parsed AS (
    SELECT *,
        list_transform(
            json_extract(payload, '$[*]'),
            lambda vector: list_transform(
                json_extract_string(vector, '$[*]'),
                lambda raw: try_cast(regexp_extract(raw, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
            )
        ) AS vectors
    FROM listed
    WHERE json_type(payload) = 'ARRAY' AND list_filter(json_type(payload, '$[*]'), lambda t: t != 'ARRAY') = []
), paired AS (
    SELECT unnest(chunk_ids) AS chunk_id, batch_id, unnest(vectors) AS embedding, requested_ts,
        generate_subscripts(chunk_ids, 1) AS place
    FROM parsed
    WHERE len(vectors) = len(chunk_ids) AND list_filter(flatten(vectors), lambda x: isfinite(x) IS NOT TRUE) = []
)
SELECT chunk_id, batch_id, embedding
FROM paired
WHERE chunk_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY requested_ts DESC, batch_id DESC, place DESC) = 1
