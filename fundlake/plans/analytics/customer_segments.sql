SELECT bas_dd, customer_id, ifnull(customer_grade, '일반') AS customer_grade,
    ifnull(risk_profile_level, 3) AS risk_profile_level
FROM {{current_customers}}
