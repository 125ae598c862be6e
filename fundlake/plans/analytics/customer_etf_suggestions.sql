WITH members AS (FROM {{customer_segments}} QUALIFY bas_dd = max(bas_dd) OVER ()),
owned AS (FROM members JOIN {{current_holdings}} USING (bas_dd, customer_id) WHERE qty > 0),
counted AS (SELECT customer_grade, risk_profile_level, etf_code, count(*) AS holder_cnt FROM owned GROUP BY ALL)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY holder_cnt DESC, etf_code)::INTEGER AS suggestion_rank,
    etf_code, holder_cnt
FROM members
JOIN counted USING (customer_grade, risk_profile_level)
ANTI JOIN owned USING (customer_id, etf_code)
QUALIFY suggestion_rank <= 3
