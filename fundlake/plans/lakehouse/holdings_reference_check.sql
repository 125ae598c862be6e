WITH customers AS {{current_customers}}, funds AS {{silver_etf_master}}, trades AS {{silver_etf_trades}}
SELECT bas_dd, count(*) AS holding_cnt,
    count(*) FILTER (NOT EXISTS (FROM customers c WHERE c.customer_id = h.customer_id AND c.bas_dd = h.bas_dd))
        AS outside_gold_cnt,
    count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM customers)) AS unknown_customer_cnt,
    count(*) FILTER (etf_code NOT IN (SELECT isu_cd FROM funds)) AS unknown_fund_cnt,
    count(*) FILTER (
        NOT EXISTS (FROM trades t WHERE t.isu_cd = h.etf_code AND t.bas_dd = h.bas_dd AND tdd_clsprc IS NOT NULL)
    ) AS unpriced_cnt
FROM {{current_holdings}} h
GROUP BY bas_dd
