WITH held AS {{current_holdings}},
steps AS (
    SELECT bas_dd, lag(bas_dd) OVER (ORDER BY bas_dd) AS prev_bas_dd
    FROM (SELECT DISTINCT bas_dd FROM held)
    QUALIFY prev_bas_dd IS NOT NULL
), compared AS (
    SELECT bas_dd, prev_bas_dd, customer_id, etf_code, ifnull(earlier.qty, 0) AS prev_qty,
        ifnull(later.qty, 0) AS qty
    FROM (SELECT steps.*, customer_id, etf_code, qty FROM steps JOIN held ON held.bas_dd = prev_bas_dd) earlier
    FULL JOIN (SELECT steps.*, customer_id, etf_code, qty FROM steps JOIN held USING (bas_dd)) later
        USING (bas_dd, prev_bas_dd, customer_id, etf_code)
)
SELECT *,
    CASE
        WHEN prev_qty = 0 THEN 'opened' WHEN qty = 0 THEN 'closed'
        WHEN qty < prev_qty THEN 'decreased' ELSE 'increased'
    END AS change_type
FROM compared
WHERE prev_qty != qty
