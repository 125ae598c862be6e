SELECT * REPLACE (join_date::VARCHAR AS join_date) FROM {{current_customers}}
