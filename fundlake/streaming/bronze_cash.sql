SELECT *, 'landing' AS _bronze_source FROM customer_cash_portfolio
