SELECT bas_dd, customer_id, birth_year, risk_profile_level,
    CASE risk_profile_level
        WHEN 1 THEN '공격투자형' WHEN 2 THEN '적극투자형' WHEN 3 THEN '위험중립형' WHEN 4 THEN '안정추구형'
        WHEN 5 THEN '안정형'
    END AS risk_profile_name,
    join_date, customer_grade
FROM {{current_customers}}
QUALIFY bas_dd = max(bas_dd) OVER ()
