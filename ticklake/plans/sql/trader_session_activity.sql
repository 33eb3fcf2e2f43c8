WITH starts AS (
  SELECT *, coalesce(epoch_us(trade_timestamp) - epoch_us(lag(trade_timestamp) OVER (PARTITION BY trader_id ORDER BY trade_timestamp))
                     > 60000000, true) AS new
  FROM silver_trades
), numbered AS (
  SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY trader_id ORDER BY trade_timestamp) AS session FROM starts
)
SELECT trader_id, min(trade_timestamp) AS first_trade_at, max(trade_timestamp) AS last_trade_at, count(*) AS trade_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT symbol) AS symbols
FROM numbered GROUP BY trader_id, session
