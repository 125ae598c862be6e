SELECT * REPLACE (cash_amt::DOUBLE AS cash_amt) FROM {{current_cash}}
