SELECT * REPLACE (qty::DOUBLE AS qty) FROM {{current_holdings}}
