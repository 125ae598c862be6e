WITH members AS {{customer_segments}},
steps AS (
    SELECT bas_dd AS to_dd, lag(bas_dd) OVER (ORDER BY bas_dd) AS from_dd
    FROM (SELECT DISTINCT bas_dd FROM members)
    QUALIFY from_dd IS NOT NULL
)
SELECT to_dd AS bas_dd, earlier.customer_grade AS from_grade, later.customer_grade AS to_grade,
    count(*) AS customer_cnt,
    count(*) FILTER (earlier.risk_profile_level != later.risk_profile_level) AS risk_changed_cnt
FROM (FROM steps JOIN members ON bas_dd = from_dd) earlier
FULL JOIN (FROM steps JOIN members ON bas_dd = to_dd) later USING (to_dd, customer_id)
GROUP BY ALL
