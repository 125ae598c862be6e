SELECT *
FROM customer_master
WHERE customer_id IS NOT NULL AND bas_dd IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, bas_dd
    ORDER BY load_ts DESC, birth_year DESC, risk_profile_level DESC, risk_profile_name DESC,
        join_date DESC, customer_grade DESC, source_sys DESC
) = 1
