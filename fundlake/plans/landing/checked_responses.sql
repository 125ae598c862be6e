SELECT *,
    CASE WHEN regexp_full_match(bas_dd_api, '\d{8}') THEN strftime(try_strptime(bas_dd_api, '%Y%m%d'), '%Y-%m-%d')
    END AS bas_dd,
    CASE
        WHEN bas_dd IS NULL THEN 'invalid day'
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed call'
        WHEN json_type(try_cast(body AS JSON), '$.OutBlock_1') IS DISTINCT FROM 'ARRAY' THEN 'malformed body'
    END AS problem
FROM market_responses
