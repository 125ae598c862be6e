WITH limits AS (
    SELECT customer_id, ifnull(customer_grade, '일반') AS grade,
        (CASE grade WHEN 'VVIP' THEN 50e6 WHEN 'VIP' THEN 20e6 WHEN 'GOLD' THEN 5e6 ELSE 0.1e6 END)::BIGINT
            AS min_cash,
        (CASE grade WHEN 'VVIP' THEN 800e6 WHEN 'VIP' THEN 300e6 WHEN 'GOLD' THEN 120e6 ELSE 30e6 END)::BIGINT
            AS max_cash
    FROM {{current_customers}}
    QUALIFY bas_dd = max(bas_dd) OVER ()
)
SELECT customer_id, bas_dd, grade AS customer_grade, cash_amt, min_cash, max_cash,
    CASE WHEN cash_amt > max_cash THEN max_cash WHEN cash_amt >= min_cash THEN cash_amt ELSE min_cash END
        AS clipped_amt,
    CASE
        WHEN cash_amt > max_cash THEN 'above' WHEN cash_amt >= min_cash THEN 'inside'
        WHEN cash_amt < min_cash THEN 'below' ELSE 'missing'
    END AS range_status
FROM {{current_cash}}
JOIN limits USING (customer_id)
