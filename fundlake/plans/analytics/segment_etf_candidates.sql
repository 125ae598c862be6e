WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY bas_dd, customer_grade, risk_profile_level) AS segment_size
    FROM {{customer_segments}}
), counted AS (
    SELECT bas_dd, m.customer_grade, m.risk_profile_level, etf_code, etf_name, segment_size, count(*) AS holder_cnt
    FROM members m
    JOIN {{gold_customer_portfolio_daily}} USING (bas_dd, customer_id)
    WHERE qty > 0 AND etf_name IS NOT NULL
    GROUP BY ALL
)
SELECT bas_dd, customer_grade, risk_profile_level,
    row_number() OVER (
        PARTITION BY bas_dd, customer_grade, risk_profile_level ORDER BY holder_cnt DESC, etf_code
    )::INTEGER AS fund_rank,
    etf_code, etf_name, holder_cnt, holder_cnt / segment_size AS holder_share
FROM counted
QUALIFY fund_rank <= 5
