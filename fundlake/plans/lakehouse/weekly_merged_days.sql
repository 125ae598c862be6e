WITH merged AS (
    SELECT *, least(greatest(floor((epoch(load_ts) - epoch(DATE '2026-01-01')) / (7 * 86400)), 0), 9) AS week
    FROM customer_etf_portfolio
    WHERE customer_id IS NOT NULL AND bas_dd IS NOT NULL AND etf_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, bas_dd, etf_code ORDER BY week, load_ts DESC, source_sys DESC, qty DESC
    ) = 1
)
SELECT bas_dd, count(*) AS row_cnt, ifnull(sum(qty), 0)::DOUBLE AS total_qty, max(load_ts) AS last_load_ts,
    count(DISTINCT week) AS merge_cnt
FROM merged
GROUP BY bas_dd
