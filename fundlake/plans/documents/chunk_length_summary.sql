SELECT count(chars) AS chunk_cnt, avg(chars) AS mean_len, stddev_samp(chars) AS std_len, min(chars) AS min_len,
    quantile_cont(chars, 0.25) AS p25_len, quantile_cont(chars, 0.5) AS p50_len,
    quantile_cont(chars, 0.75) AS p75_len, max(chars) AS max_len
FROM (SELECT chunk_char_len AS chars FROM {{newest_chunks}})
