SELECT response_id, bas_dd_api, page_no, fetched_ts, http_status, problem,
    bool_or(problem IS NULL) OVER (PARTITION BY bas_dd_api, page_no) AS recovered
FROM {{checked_responses}}
QUALIFY problem IS NOT NULL
