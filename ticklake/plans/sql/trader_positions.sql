WITH latest AS (
  SELECT symbol, CAST(round(price * 100) AS BIGINT) AS last FROM silver_trades
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_timestamp DESC, kafka_timestamp DESC, "partition" DESC, "offset" DESC, trade_id DESC) = 1
), held AS (
  SELECT trader_id, symbol, sum(CASE side WHEN 'BUY' THEN quantity ELSE -quantity END) AS net,
         sum(CASE side WHEN 'BUY' THEN quantity ELSE -quantity END * CAST(round(price * 100) AS BIGINT)) AS cost
  FROM silver_trades GROUP BY trader_id, symbol
)
SELECT trader_id, symbol, CAST(net AS BIGINT) AS net_quantity, CAST(cost AS DOUBLE) / 100 AS net_cost,
       CAST(last AS DOUBLE) / 100 AS last_price, CAST(net * last - cost AS DOUBLE) / 100 AS profit
FROM held JOIN latest USING (symbol)
