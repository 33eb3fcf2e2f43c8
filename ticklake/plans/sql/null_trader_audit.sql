SELECT * FROM silver_trades WHERE trader_id IS NULL OR trader_id = 'null'
