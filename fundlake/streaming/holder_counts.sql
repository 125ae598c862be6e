SELECT bas_dd, etf_code, count(*) FILTER (qty > 0) AS holder_cnt,
    ifnull(sum(qty) FILTER (qty > 0), 0)::BIGINT AS total_qty
FROM {{current_holdings}}
GROUP BY ALL
